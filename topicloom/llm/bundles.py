"""Split a corpus into numbered bundles of similar size for multi-pass operators.

Findings are keyed by bundle number and position within the bundle, never by document id or text. Ids may therefore
be null or duplicated, and a large source or group of duplicates cannot cause data skew.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from topicloom.llm.frames import (
    rename_by_position,
    checkpoint,
    column_index,
    retained_columns,
)
from topicloom.llm.texts import SLICE_BYTES, iter_slice_bounds
from topicloom.sources.folders import Folder

_ROW_BITS = 36
_METADATA_FILE = "_bundles.json"


class Bundle(NamedTuple):
    """A batch of consecutive input rows. ``number`` plus a row's index in ``rows`` is unique across the corpus."""

    number: int
    rows: pa.Table
    texts: pa.ChunkedArray


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_bundles(
    serialized: pa.RecordBatch | pa.Table, text_index: int
) -> Iterator[Bundle]:
    for number, content in zip(serialized["number"].to_pylist(), serialized["content"]):
        rows = pa.ipc.open_stream(content.as_py()).read_all()
        yield Bundle(number, rows, rows[text_index].cast(pa.string()))


@dataclass(frozen=True)
class Bundles:
    """Checkpointed bundles of a corpus, with its ``schema`` and total text size ``n_bytes``."""

    stored: DataFrame
    schema: StructType
    text_at: int
    n_bytes: int
    next_number: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text: str,
        first_number: int = 0,
        bundle_bytes: int = SLICE_BYTES,
    ) -> Self:
        """Bundle each partition of ``docs`` without a shuffle. Texts larger than ``bundle_bytes`` are not split."""
        text_index = column_index(docs, text)

        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_offset = 0
            for batch in batches:
                sizes = pc.binary_length(batch[text_index].cast(pa.string())).fill_null(
                    0
                )
                for row_slice in iter_slice_bounds(sizes, bundle_bytes):
                    metadata = {
                        "before": [row_offset + row_slice.start],
                        "n_rows": [row_slice.stop - row_slice.start],
                    }
                    size = pc.sum(sizes[row_slice]).as_py()
                    yield pa.record_batch(
                        {
                            **metadata,
                            "n_bytes": [size],
                            "content": [_serialize_rows(batch[row_slice])],
                        }
                    )
                row_offset += len(batch)

        number = (
            shiftleft(spark_partition_id().cast("long"), _ROW_BITS)
            + col("before")
            + first_number
        )
        bundles = rename_by_position(docs).mapInArrow(
            build_bundles, "before long, n_rows long, n_bytes long, content binary"
        )
        stored = checkpoint(bundles.withColumn("number", number))
        n_bytes, end = stored.agg(
            F.sum("n_bytes"), F.max(col("number") + col("n_rows"))
        ).first()
        return cls(
            stored.select("number", "content"),
            docs.schema,
            text_index,
            n_bytes or 0,
            end or first_number,
        )

    def save(self, path: str) -> None:
        """Write the bundles and their metadata to a new directory."""
        self.stored.write.parquet(path)
        metadata = {
            "text_at": self.text_at,
            "n_bytes": self.n_bytes,
            "next_number": self.next_number,
        }
        metadata_json = json.dumps({"schema": self.schema.jsonValue(), **metadata})
        Folder(self.stored.sparkSession, path).write_text(_METADATA_FILE, metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load bundles written by :meth:`save`."""
        metadata = json.loads(Folder(spark, path).read_text(_METADATA_FILE))
        schema = StructType.fromJson(metadata.pop("schema"))
        return cls(spark.read.parquet(path), schema, **metadata)

    def require_columns_of(self, other: Self) -> None:
        """Raise ``ValueError`` unless both corpora have the same column names, types and order."""
        if other.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"expected the columns {self.schema.simpleString()}, got {other.schema.simpleString()}"
            )

    def followed_by(self, other: Self) -> Self:
        """Union two corpora. ``other`` must have the same schema and be numbered starting from ``next_number``."""
        return replace(
            other,
            stored=self.stored.union(other.stored),
            n_bytes=self.n_bytes + other.n_bytes,
        )

    def scan(
        self,
        func: Callable[[Iterator[Bundle]], Iterator[pa.Table]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's bundles and return the resulting rows."""
        text_index = self.text_at

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in func(
                bundle
                for batch in batches
                for bundle in _deserialize_bundles(batch, text_index)
            ):
                yield from table.to_batches()

        return self.stored.mapInArrow(process_partition, schema)

    def revisit(
        self,
        findings: DataFrame,
        func: Callable[[Bundle, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle with the ``findings`` whose ``bucket`` equals its number, and apply ``func``."""
        text_index = self.text_at

        def process_group(serialized: pa.Table, bundle_findings: pa.Table) -> pa.Table:
            return func(
                next(_deserialize_bundles(serialized, text_index)), bundle_findings
            )

        # The findings derive from these bundles, so assign new column ids to avoid ambiguous references.
        bundles = self.stored.toDF(*self.stored.columns).groupBy("number")
        return bundles.cogroup(
            findings.toDF(*findings.columns).groupBy("bucket")
        ).applyInArrow(process_group, schema)

    def rewrite(
        self,
        findings: DataFrame,
        transform: Callable[[Bundle, pa.Table], list[pa.Array]],
        schema_ddl: str,
    ) -> DataFrame:
        """Update the corpus with the columns returned by ``transform``, as declared in ``schema_ddl``.

        The first column replaces the text column, keeping its name and position. The others are appended and replace
        any input columns of the same name.
        """
        text_field, *new_fields = StructType.fromDDL(schema_ddl).fields
        text_index = self.text_at
        retained = retained_columns(
            self.schema.names, [field.name for field in new_fields]
        )
        fields = [
            text_field if i == text_index else self.schema[i] for i in retained
        ] + new_fields

        def rewrite_bundle(bundle: Bundle, bundle_findings: pa.Table) -> list[pa.Array]:
            texts, *new_columns = transform(bundle, bundle_findings)
            return [
                texts if i == text_index else bundle.rows[i] for i in retained
            ] + new_columns

        return self._unbundle(findings, rewrite_bundle, fields).toDF(
            *retained.values(), *(field.name for field in new_fields)
        )

    def without(self, rows_to_drop: DataFrame) -> DataFrame:
        """Return the corpus excluding the rows identified by ``(bucket, row)`` in ``rows_to_drop``.

        ``bucket`` is the bundle number, and ``row`` is that number plus the row's index within the bundle.
        """

        def filter_bundle(bundle: Bundle, bundle_findings: pa.Table) -> list[pa.Array]:
            keep_mask = np.ones(len(bundle.rows), bool)
            keep_mask[bundle_findings["row"].to_numpy() - bundle.number] = False
            return bundle.rows.filter(keep_mask).columns

        return self._unbundle(rows_to_drop, filter_bundle, self.schema.fields).toDF(
            *self.schema.names
        )

    def _unbundle(
        self,
        findings: DataFrame,
        func: Callable[[Bundle, pa.Table], list[pa.Array]],
        fields: list[StructField],
    ) -> DataFrame:
        schema = StructType(
            [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
        )
        arrow_schema = to_arrow_schema(schema)
        return self.revisit(
            findings,
            lambda *args: pa.table(func(*args), arrow_schema.names).cast(arrow_schema),
            schema,
        )
