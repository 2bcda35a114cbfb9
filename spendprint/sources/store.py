"""A versioned store of named results with atomic commits.

Each write goes to a new version folder and is committed by writing a marker file::

    <root>/<name>/v00000002-3f9a1c27/part=<part>/*.parquet
    <root>/<name>/v00000002-3f9a1c27/_COMPLETE

Readers use the latest committed version, so an interrupted write leaves the previous one readable
and a result can be rebuilt from itself. Folders are never renamed, because object stores cannot do
that atomically. Nothing is deleted; `Store.superseded` lists the folders eligible for cleanup.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendprint.session import parallel_map
from spendprint.sources.buckets import BucketSpec
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.scratch import new_output_folder, parquet_writer

ROWS = "rows"
# Metadata key marking an incremental version, which extends earlier ones instead of replacing them.
BUILDS_ON_EARLIER = "builds_on_earlier"

_COMMIT_MARKER = "_COMPLETE"
_PART = "part"
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass
class Version:
    """A single version of a result: its folder, Parquet part schemas and free-form metadata."""

    spark: SparkSession
    folder: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    adopted: dict[str, str] = field(default_factory=dict)
    layouts: dict[str, dict] = field(default_factory=dict)

    def path(self, part: str = ROWS) -> str:
        """Return the path of a part. Non-Parquet parts are written directly to this path."""
        result_dir, _, version_name = self.folder.rpartition("/")
        return f"{result_dir}/{self.adopted.get(part, version_name)}/{_PART}={_validate_name(part)}"

    def adopt(self, source_version: "Version", part: str) -> None:
        """Reference a Parquet part from an earlier version of this result without copying it."""
        self.adopted[part] = source_version.path(part).split("/")[-2]
        self.schemas[part] = source_version.schemas[part]
        if part in source_version.layouts:
            self.layouts[part] = source_version.layouts[part]

    def write(self, df: DataFrame, part: str = ROWS) -> DataFrame:
        """Write a Parquet part and return a DataFrame backed by the written files."""
        parquet_writer(df).parquet(self.path(part))
        self.schemas[part] = df.schema.jsonValue()
        return self.read(part)

    def write_in_buckets(
        self, df: DataFrame, bucket_spec: BucketSpec, part: str = ROWS
    ) -> None:
        """Write a bucketed Parquet part. Read it with `read_in_buckets` for shuffle-free joins."""
        bucket_spec.write(df, self.path(part))
        self.schemas[part], self.layouts[part] = df.schema.jsonValue(), asdict(
            bucket_spec
        )

    def write_split(
        self,
        df: DataFrame,
        conditions: Mapping[str, Column],
        columns: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write each row to the first part whose condition it matches, in a single pass.

        ``columns`` optionally maps a part to the subset of columns in its read schema.
        """
        part_expr = F.coalesce(
            *(F.when(condition, part) for part, condition in conditions.items())
        )
        parquet_writer(df.withColumn(_PART, part_expr)).parquet(
            self.folder, "append", _PART
        )
        fs = FileSystem(self.spark, self.folder)
        for part in conditions:
            fs.make_folder(self.path(part))
            part_columns = (columns or {}).get(part, df.columns)
            self.schemas[part] = StructType(
                [df.schema[name] for name in part_columns]
            ).jsonValue()
        return {part: self.read(part) for part in conditions}

    def read(self, part: str = ROWS) -> DataFrame:
        """Read a Parquet part, including its subfolders."""
        reader = self.spark.read.schema(self.schema(part))
        return reader.parquet(self.path(part), recursiveFileLookup=True)

    def read_in_buckets(self, part: str = ROWS) -> DataFrame:
        """Read a Parquet part, with one task per bucket if it is bucketed."""
        if bucket_spec := self.buckets(part):
            return bucket_spec.read(self.spark, self.path(part), self.schema(part))
        return self.read(part)

    def buckets(self, part: str = ROWS) -> BucketSpec | None:
        """Return the bucket spec of a Parquet part, or None if it is not bucketed."""
        return BucketSpec(**self.layouts[part]) if part in self.layouts else None

    def schema(self, part: str = ROWS) -> StructType:
        """Return the stored schema of a Parquet part."""
        return StructType.fromJson(self.schemas[part])


class Store:
    """Named results stored under ``root``, which defaults to a new path in the shared folder.

    ``origin`` is an optional fingerprint of the inputs and settings. It is recorded on every write,
    and `has` only accepts results that match it, so a restart can tell reusable results from stale
    ones.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, origin: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_folder(spark)
        self.files = FileSystem(spark, self.root)
        self._origin = origin

    def section(self, name: str) -> "Store":
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, f"{self.root}/{_validate_name(name)}", self._origin)

    def made_from(self, *sources: object) -> "Store":
        """Return a store with the same root and a hash of ``sources`` as its origin."""
        return Store(
            self.spark, self.root, hashlib.sha256(repr(sources).encode()).hexdigest()
        )

    def names(self) -> list[str]:
        """List the names of all results for which `has` is true."""
        entries = self.files.names(self.root)
        return [
            name for name in entries if _NAME_PATTERN.fullmatch(name) and self.has(name)
        ]

    def has(self, name: str) -> bool:
        """Return whether a current version exists and matches this store's origin, if set."""
        version = next(self.history(name), None)
        return version is not None and self._origin in (
            None,
            version.notes.get("origin"),
        )

    def history(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of a result, newest first."""
        for folder in filter(self._is_complete, reversed(self._folders(name))):
            metadata = json.loads(self.files.read_text(f"{folder}/{_COMMIT_MARKER}"))
            yield Version(self.spark, folder, **metadata)

    def find(self, name: str) -> Version | None:
        """Return the latest committed version matching this store's origin, even if superseded."""
        versions = self.history(name)
        return next(
            (v for v in versions if self._origin in (None, v.notes.get("origin"))), None
        )

    def current(self, name: str) -> Version:
        """Return the latest committed version of a result."""
        version = next(self.history(name), None)
        if version is None:
            raise FileNotFoundError(f"no complete result {name!r} in {self.root}")
        return version

    def read(self, name: str, part: str = ROWS) -> DataFrame:
        """Read a part from the current version of a result."""
        return self.current(name).read(part)

    @contextmanager
    def replacing(self, name: str) -> Iterator[Version]:
        """Yield a new version to write to, committing it only if the ``with`` block succeeds."""
        folders = self._folders(name)
        next_number = (
            int(_VERSION_PATTERN.fullmatch(folders[-1].rpartition("/")[2])[1]) + 1
            if folders
            else 1
        )
        version = Version(
            self.spark, f"{self.root}/{name}/v{next_number:08d}-{uuid.uuid4().hex[:8]}"
        )
        version.notes["origin"] = self._origin
        yield version
        metadata = {
            attr: getattr(version, attr)
            for attr in ("schemas", "notes", "adopted", "layouts")
        }
        self.files.write_text(
            f"{version.folder}/{_COMMIT_MARKER}", json.dumps(metadata)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Commit a DataFrame as a new version of a result and read it back."""
        with self.replacing(name) as version:
            return version.write(df)

    def write_parts(
        self, name: str, parts: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several DataFrames in parallel as one new version and read them back."""
        with self.replacing(name) as version:
            written_dfs = parallel_map(
                self.spark, lambda part: version.write(parts[part], part), parts
            )
        return dict(zip(parts, written_dfs, strict=True))

    def superseded(self, name: str) -> list[str]:
        """List older version folders, committed or not, that the current version does not need."""
        current = self.current(name)
        if current.notes.get(BUILDS_ON_EARLIER):
            return []
        referenced_folders = {
            current.path(part).rpartition("/")[0] for part in current.adopted
        }
        older_folders = (
            folder for folder in self._folders(name) if folder < current.folder
        )
        return [folder for folder in older_folders if folder not in referenced_folders]

    def _folders(self, name: str) -> list[str]:
        parent = f"{self.root}/{_validate_name(name)}"
        return [
            f"{parent}/{entry}"
            for entry in self.files.names(parent)
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _is_complete(self, folder: str) -> bool:
        return self.files.exists(f"{folder}/{_COMMIT_MARKER}")


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a result: use letters, digits, '_', '.' and '-'"
        )
    return name
