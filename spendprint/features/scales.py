"""Scales: feature parameters fitted on a whole table, such as category means or the minimum amount.

A model's splits are only valid for the scales it was trained with. Scales are therefore saved
with each run and reused unchanged when the run's models score other cards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from spendprint.sources.store import Store, Version

Value = TypeVar("Value")


@dataclass(frozen=True)
class ScaleStore:
    """Stores the scales of one input table, fitting each on first use unless ``frozen``."""

    store: Store
    frozen: bool = False

    def value(self, name: str, fit: Callable[[], Value]) -> Value:
        """Load or fit a scale that is a number or a nested list of numbers."""
        return self._version(
            name, lambda version: version.notes.update(value=fit())
        ).notes["value"]

    def table(self, name: str, fit: Callable[[], DataFrame]) -> DataFrame:
        """Load or fit a scale that is a DataFrame of any size."""
        return self._version(name, lambda version: version.write(fit())).read()

    def copy_to(self, target: Store) -> None:
        """Copy all scales fitted so far to ``target``."""
        for name in self.store.files.names(self.store.root):
            if source_version := self.store.find(name):
                with target.replacing(name) as target_version:
                    target_version.notes["value"] = source_version.notes.get("value")
                    if source_version.schemas:
                        target_version.write(source_version.read())

    def _version(self, name: str, populate: Callable[[Version], object]) -> Version:
        if existing_version := self.store.find(name):
            return existing_version
        if self.frozen:
            raise FileNotFoundError(
                f"the scale {name!r} was not saved in {self.store.root}"
            )
        with self.store.replacing(name) as version:
            populate(version)
        return version
