"""Test helpers for comparing results and building small input tables."""

import json
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from topicloom.settings import RetryDelays
from topicloom.sources.live_model import ModelService
from topicloom.sources.tables import TABLE_SCHEMAS, get_schema_ddl

DEFAULT_TIMESTAMP = datetime(2025, 10, 15, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_DEFAULTS = {
    "lang": "English",
    "data_date": 20251015,
    "loaded_at": DEFAULT_TIMESTAMP,
    "saved_at": DEFAULT_TIMESTAMP,
    "received_at": DEFAULT_TIMESTAMP,
    "status_code": "200",
    "http_status": 200,
    "attempt": 1,
    "run_id": 1,
    "mentions": 2,
    "index_group": [1],
    "topics_list": "A | b | c",
}


def _fill_defaults(name: str, records: list[dict]) -> list[dict]:
    """Build full rows for input table ``name``, using the 1-based row number for missing IDs and defaults elsewhere."""
    records_with_ids = (
        {"contact_id": n, "reply_id": n, "group_id": n, "topic_index": n} | r
        for n, r in enumerate(records, 1)
    )
    return [
        {column: (_DEFAULTS | record).get(column) for column in TABLE_SCHEMAS[name]}
        for record in records_with_ids
    ]


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a small DataFrame with the schema of input table ``name``."""
    return spark.createDataFrame(_arrow_table(name, records), get_schema_ddl(name))


def _arrow_table(name: str, records: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(_fill_defaults(name, records), schema)


def write_table(path: Path, name: str, records: list[dict]) -> None:
    """Write a small input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, records), path)


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def reply_body(answer, **envelope) -> str:
    """Build a chat-completion response body with ``answer`` as its message, JSON-encoding non-string values."""
    content = answer if isinstance(answer, str) else json.dumps(answer)
    return json.dumps(
        {
            "choices": [{"finish_reason": "stop", "message": {"content": content}}],
            **envelope,
        }
    )


def make_scripted_service(handler, **limits) -> ModelService:
    """Create a stub service that calls ``handler(instruction, text, seed)`` to get each ``(status, answer)``."""

    def send(body: str) -> tuple[int, str]:
        request = json.loads(body)
        status, answer = handler(
            *(message["content"] for message in request["messages"]), request["seed"]
        )
        content = json.dumps(answer) if isinstance(answer, dict) else answer
        return status, json.dumps({"choices": [{"message": {"content": content}}]})

    return ModelService(
        lambda: send, **{"delays": RetryDelays(first_back_off=0, wait=0), **limits}
    )


def report(output: str | Path, name: str) -> dict:
    """Read the metrics that a job reported under ``name``."""
    return json.loads(Path(output, "reports", f"{name}.json").read_text())


def parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def connect(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``source``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection


def _hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value


def row_multiset(rows: DataFrame | list) -> Counter:
    """Return rows as a multiset of tuples, with doubles rounded to ten significant digits."""
    return Counter(
        map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def expected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components in plain Python, excluding nodes that only have self-loops."""
    component_by_node = {}
    for src, dst in edges:
        if src != dst and dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def shuffled_columns(*plans: str) -> list[set[str]]:
    """Return the input columns of each shuffle in the given :func:`physical_plan` outputs."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def assert_matches_sql(df: DataFrame, source: str | Path, sql: str) -> None:
    """Assert that ``df`` matches the schema and rows DuckDB returns for ``sql`` on the tables in ``source``."""
    with connect(source) as connection:
        expected_dtypes = [
            (name, _spark_type(dtype))
            for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
        ]
        expected = row_multiset(connection.execute(sql).fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = row_multiset(df)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:3]}; {len(missing)} lacking {missing[:3]}"
