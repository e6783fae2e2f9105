"""Deterministically shuffle rows into shards using a Feistel permutation of the global row numbers.

A Feistel network permutes integers of an even bit width. Cycle walking (reapplying it until the value is below the
row count) restricts it to valid row numbers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Given
the row count and the seed, rows can be mapped to slots and back without reading any data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from topicloom.llm.arrays import GOLDEN_GAMMA, mix64
from topicloom.llm.frames import (
    rename_by_position,
    checkpoint,
    column_index,
    retained_columns,
)
from topicloom.operators.numbering import number_rows

SHARDS = 8

_PASSES = 8


@dataclass(frozen=True)
class ShardPermutation:
    """A permutation of ``range(rows)``, distributed round-robin across ``shards``."""

    rows: int
    shards: int = SHARDS
    seed: int = 0

    def place_of(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._keys()), self.shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each shard and slot."""
        return self._walk(slots * self.shards + shards, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(
            np.arange(1, _PASSES + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed % 2**64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Permute by cycle walking. The domain is under 4x the row count, so this averages fewer than four steps."""
        if ((indices < 0) | (indices >= self.rows)).any():
            raise ValueError(f"only the numbers from 0 to {self.rows - 1} are shuffled")
        half_bits = ((self.rows - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right + key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    seed: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the 0-based columns ``row_number`` (sorted by ``order``), ``shard`` and ``slot`` (contiguous per shard).

    Shard sizes differ by at most one row, and the result does not depend on how ``docs`` is partitioned. Nulls sort
    first in ``order``, and ties are broken by a hash of the whole row. Duplicate rows each get their own slot and are
    spread across tasks, however many there are. Text passes through unchanged, so it may be null, empty or long.
    New columns replace existing columns of the same name. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    positional_df = rename_by_position(docs)
    tiebreakers = {
        "content": xxhash64(to_json(struct("*"))),
        "copy": monotonically_increasing_id(),
    }
    checkpointed_df = checkpoint(positional_df.withColumns(tiebreakers))
    permutation = ShardPermutation(checkpointed_df.count(), shards, seed)

    @arrow_udf("struct<shard: int, slot: long>")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.place_of(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    numbered_df = number_rows(
        checkpointed_df,
        "rank",
        [
            *(positional_df.columns[column_index(docs, column)] for column in order),
            *tiebreakers,
        ],
    )
    row_number = col("rank") - 1
    retained = retained_columns(docs.columns, ["row_number", "shard", "slot"])
    passthrough_cols = (
        col(positional_df.columns[i]).alias(name) for i, name in retained.items()
    )
    return numbered_df.withColumn("place", assign_slots(row_number)).select(
        *passthrough_cols, row_number.alias("row_number"), "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet partitioned by ``shard``, with file names and rows in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
