"""Parquet tables with exactly-once batch commits, for jobs that must recover from interruption.

Each batch is written to a new directory and becomes visible only when an empty marker file naming
that directory is created under `_commits`. A failure before then leaves the table unchanged, and
the markers record where to resume. Nothing is overwritten or deleted. Assumes a single writer per table.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricelens.sources.folders import Folder

_COMMITS_DIR = "_commits"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class _Commit(NamedTuple):
    """A commit whose directory covers versions `first` through `number`. `batch` is empty for compactions."""

    number: int
    first: int
    folder: str
    batch: str

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        *versions, folder, batch_id = marker.split("-", 3)
        return cls(*map(int, versions), folder, batch_id)

    @property
    def marker(self) -> str:
        return "-".join(map(str, self))


class BatchTable:
    """A merge-on-read table that merges its committed batches using `combine`.

    `combine` reduces rows of the table's schema to one per key. It must be associative and commutative,
    so that batching and order don't affect the result. If it is omitted, batches are appended.

    Batches are stored separately and merged at read time, so a small batch never triggers a rewrite
    of a large table. Call `compact` to rewrite the table explicitly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._combine = combine or (lambda df: df)
        self._partition_by = list(partition_by)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [commit.batch for commit in self._commits() if commit.batch]

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        active_commits = self._live(self._commits())
        df = self._scan(active_commits)
        return self._combine(df) if len(active_commits) > 1 else df

    def apply(self, batch_id: str | int, df: DataFrame) -> bool:
        """Commit `df` (at most one row per key) and return True, or return False if `batch_id` is already committed."""
        commits = self._commits()
        if any(commit.batch == str(batch_id) for commit in commits):
            return False
        self._commit(df, len(commits), len(commits), str(batch_id))
        return True

    def compact(self) -> None:
        """Rewrite the table into a single directory that supersedes all earlier commits."""
        if len(self._live(commits := self._commits())) > 1:
            self._commit(self.read(), len(commits), 0, "")

    def superseded(self) -> list[str]:
        """Return the directory paths superseded by compaction, for a retention policy to expire."""
        commits = self._commits()
        return [
            self._path(commit.folder)
            for commit in sorted(set(commits) - set(self._live(commits)))
        ]

    def _commits(self) -> list[_Commit]:
        return sorted(
            _Commit.from_marker(name)
            for name in self._folder.names(_COMMITS_DIR)
            if name[0].isdigit()
        )

    @staticmethod
    def _live(commits: list[_Commit]) -> list[_Commit]:
        active_commits = []
        for commit in commits:
            active_commits = [
                *(older for older in active_commits if older.number < commit.first),
                commit,
            ]
        return active_commits

    def _commit(
        self, df: DataFrame, version: int, first_version: int, batch_id: str
    ) -> None:
        commit = _Commit(version, first_version, uuid.uuid4().hex, batch_id)
        df.select(*self._schema.names).write.partitionBy(*self._partition_by).parquet(
            self._path(commit.folder)
        )
        self._folder.mark(f"{_COMMITS_DIR}/{commit.marker}")

    def _path(self, folder: str) -> str:
        return f"{self._folder.path}/{folder}"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self._spark, self._schema)
        paths = [self._path(commit.folder) for commit in commits]
        # Spark's partition discovery supports only one root path per read.
        path_groups = [[path] for path in paths] if self._partition_by else [paths]
        scans = (
            self._spark.read.schema(self._schema).parquet(*group)
            for group in path_groups
        )
        return reduce(DataFrame.unionByName, scans).select(*self._schema.names)
