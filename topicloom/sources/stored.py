"""A merge-on-read Parquet table that supports batch upserts.

Each write goes to its own numbered folder and is committed only once Spark writes the ``_SUCCESS`` marker. A failure
mid-batch therefore leaves the previous state readable, and the cost of a batch scales with its changes rather than
with the table size.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from topicloom.operators.ranking import get_first_row_per_key
from topicloom.sources.folders import SUCCESS_MARKER_OPTIONS, Folder

MergeFn = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    batch: int
    is_full: bool

    @property
    def name(self) -> str:
        return f"{self.batch:010d}-{'full' if self.is_full else 'changes'}"


def latest_by(*key_cols: str) -> MergeFn:
    """Return a merge function that keeps the most recently written row for each key."""
    return lambda df: get_first_row_per_key(df, key_cols, [desc("_batch")])


class MergeOnReadTable:
    """A table stored as its latest full snapshot plus the change batches written since.

    ``merge`` resolves those rows, each tagged with its batch ID in ``_batch``, into the current table state. Once
    there are more than ``max_changes`` commits to merge, they are compacted into a new snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFn | None = None,
        max_changes: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, _batch bigint"
        self._merge = merge or (lambda df: df)
        self._max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._finished())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``. It is empty until the first commit."""
        commits = self._live(
            [
                commit
                for commit in self._finished()
                if before is None or commit.batch < before
            ]
        )
        if not commits:
            return self._spark.createDataFrame([], self._schema).limit(0).drop("_batch")
        df = self._spark.read.schema(self._schema).parquet(*map(self._path, commits))
        merged_df = df if commits[-1].is_full else self._merge(df)
        return merged_df.select(df.columns[:-1])

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one batch of rows. Reusing a batch ID overwrites that batch."""
        self._write(changes_df, batch_id, is_full=False)
        if len(self._live(self._finished())) > self._max_changes:
            self.compact()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with ``df``, which may be derived from the table itself."""
        self._write(df, batch_id, is_full=True)

    def compact(self) -> None:
        """Compact outstanding changes into a full snapshot."""
        commits = self._finished()
        if commits and not commits[-1].is_full:
            self.replace(self.read(), commits[-1].batch)

    def superseded(self) -> list[str]:
        """Return the commit paths that new reads no longer need. Cleanup is left to the owner's retention policy."""
        commits = self._finished()
        return [
            self._path(commit)
            for commit in commits[: len(commits) - len(self._live(commits))]
        ]

    def _write(self, df: DataFrame, batch_id: int | None, is_full: bool) -> None:
        if batch_id is None:
            batch_id = max((commit.batch + 1 for commit in self._finished()), default=0)
        batch_df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        batch_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(_Commit(batch_id, is_full))
        )

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder.path}/{commit.name}"

    def _finished(self) -> list[_Commit]:
        matches = filter(
            None,
            (
                re.fullmatch(r"(\d+)-(full|changes)", name)
                for name in self._folder.names()
            ),
        )
        commits = (_Commit(int(match[1]), match[2] == "full") for match in matches)
        return sorted(
            commit for commit in commits if self._folder.is_complete(commit.name)
        )

    @staticmethod
    def _live(commits: Sequence[_Commit]) -> Sequence[_Commit]:
        last_snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[last_snapshot_index:]
