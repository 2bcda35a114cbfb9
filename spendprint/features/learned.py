"""Feature blocks learned by a factorization machine.

Each fit produces a lookup table with one row per combination of categories. The table is saved in
the store's scales section, and the block is built by joining cards or purchases to it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, CARD_CATEGORICAL_COLS
from spendprint.features.store import FeatureStore
from spendprint.functions.codes import outlier_flag
from spendprint.models import factorization
from spendprint.operators.aggregate import aggregate
from spendprint.operators.encode import cooccurrence_grid
from spendprint.operators.joins import lookup_join
from spendprint.sources.scratch import materialize
from spendprint.sources.store import Version

PURCHASE_CATEGORICAL_COLS = (
    "city_id",
    "merchant_category_id",
    "state_id",
    "subsector_id",
)


@dataclass(frozen=True)
class LearnedBlock:
    """A feature block learned from the categorical columns (``codes``) of an input table.

    ``learn`` takes the table, the categorical columns, a version to save the model to and any
    settings. It returns a lookup table of feature values per category combination.
    """

    name: str
    table: str
    codes: Sequence[str]
    learn: Callable[..., DataFrame]

    def fit(self, store: FeatureStore, **settings: object) -> DataFrame:
        """Refit the model, overwrite ``models/<name>``, and return the lookup table."""
        return store.scales(self.table).store.write(
            self.name, self._learned(store, **settings)
        )

    def fit_notes(self, store: FeatureStore) -> dict[str, object]:
        """Return the metadata recorded by the latest fit."""
        return store.section("models", self.table).current(self.name).notes

    def write(self, store: FeatureStore) -> DataFrame:
        """Overwrite the block using the latest fit, fitting first if there is none."""
        lookup_df = store.scales(self.table).table(
            self.name, lambda: self._learned(store)
        )
        input_df = store.inputs.read(self.table).select(CARD_ID_COL, *self.codes)
        block = lookup_join(input_df, lookup_df, self.codes).drop(*self.codes)
        if self.table != "cards":
            block = aggregate(
                block,
                [CARD_ID_COL],
                dict.fromkeys(block.drop(CARD_ID_COL).columns, ["mean"]),
            )
        return store.section("blocks", self.table).write(self.name, block)

    def build(self, store: FeatureStore) -> None:
        """Call `write` unless the block is already stored for the current input."""
        if not store.section("blocks", self.table).has(self.name):
            self.write(store)

    def _learned(self, store: FeatureStore, **settings: object) -> DataFrame:
        with store.section("models", self.table).replacing(self.name) as model_version:
            return self.learn(
                store.inputs.read(self.table), self.codes, model_version, **settings
            )


def _fit_embeddings(
    rows: DataFrame, codes: Sequence[str], saved: Version, **settings: object
) -> DataFrame:
    cooccurrence_df = materialize(cooccurrence_grid(rows, codes).select(*codes, "num"))
    fit_result = factorization.fit_embeddings(
        cooccurrence_df, codes, factorization.Factorization(**settings)
    )
    fit_result.model.save(saved.path())
    saved.notes.update(
        {name: value for name, value in fit_result._asdict().items() if name != "model"}
    )
    return factorization.with_embeddings(cooccurrence_df, fit_result)


def _fit_outlier_scores(
    cards: DataFrame, codes: Sequence[str], saved: Version
) -> DataFrame:
    labelled_df = cards.withColumn("outliers", outlier_flag())
    factorization.fit_classifier(labelled_df, codes, "outliers").save(saved.path())
    reloaded_model = PipelineModel.load(saved.path())
    scored_df = factorization.with_score(
        cards.select(*codes).distinct(), reloaded_model
    )
    return scored_df.select(
        *codes, F.col(factorization.SCORE).alias(OUTLIER_SCORE.name)
    )


CARD_EMBEDDINGS = LearnedBlock(
    "fm_card_embeddings", "cards", CARD_CATEGORICAL_COLS, _fit_embeddings
)
OUTLIER_SCORE = LearnedBlock(
    "fm_outlier_score", "cards", CARD_CATEGORICAL_COLS, _fit_outlier_scores
)
PURCHASE_EMBEDDINGS = LearnedBlock(
    "purchase_embedding_block",
    "hist_transactions",
    PURCHASE_CATEGORICAL_COLS,
    _fit_embeddings,
)
LEARNED_BLOCKS = {
    block.name: block for block in (CARD_EMBEDDINGS, OUTLIER_SCORE, PURCHASE_EMBEDDINGS)
}
