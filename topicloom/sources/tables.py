"""Input table schemas and readers that validate against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.settings import PHASES, Phase
from topicloom.sources.folders import Folder
from topicloom.sources.saved import read_saved_table

CATALOG_PREFIX = "catalog:"
SOURCE_SEPARATOR = ";"
FEEDS = ("call_headers", "call_transcripts")

# Ingested tables keep invalid rows in a separate quarantine partition.
VALIDATION_PARTITION_COLUMN = "shelf"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_REPLY = {
    "attempt": "int",
    "http_status": "int",
    "body": "string",
    "received_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "call_headers": {
        "contact_id": "bigint",
        "lang": "string",
        "data_date": "int",
        "started_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "call_transcripts": {
        "contact_id": "bigint",
        "transcript_masked": "string",
        "data_date": "int",
        "loaded_at": "timestamp_ntz",
    },
    "call_topics": {
        "contact_id": "bigint",
        "data_date": "int",
        "lang": "string",
        "status_code": "string",
        "short_summary": "string",
        "topics": "array<string>",
        "saved_at": "timestamp_ntz",
    },
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "run_vocabulary": {
        "run_id": "bigint",
        "topic_index": "bigint",
        "lang": "string",
        "topic": "string",
        "mentions": "bigint",
    },
    "consolidated_topics": {
        "group_id": "bigint",
        "run_id": "bigint",
        "lang": "string",
        "index_group": "array<bigint>",
        "topics_list": "string",
        "mentions": "bigint",
        "topic": "string",
        "description": "string",
    },
    "topic_replies": {"reply_id": "bigint", "contact_id": "bigint", **_REPLY},
    "group_replies": {
        "reply_id": "bigint",
        "run_id": "bigint",
        "level1": "string",
        **_REPLY,
    },
    "name_replies": {
        "reply_id": "bigint",
        "run_id": "bigint",
        "lang": "string",
        "index_group": "array<bigint>",
        **_REPLY,
    },
    "topic_categories": {"level1": "string"},
    "topic_lexicon": {"topic": "string", "term": "string"},
    "prompt_templates": {
        "phase": "string",
        "system_text": "string",
        "model_name": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )


def conform_to_schema(
    df: DataFrame, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the accepted rows of input table ``name``, selecting ``columns`` (by default, all declared columns).

    Raises :class:`SchemaError` listing every selected column that is missing or has the wrong type.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    expected_types = {
        column: TABLE_SCHEMAS[name][column] for column in columns or TABLE_SCHEMAS[name]
    }
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{name}: " + "; ".join(errors))
    accepted_df = (
        df.filter(df[VALIDATION_PARTITION_COLUMN] == ACCEPTED)
        if VALIDATION_PARTITION_COLUMN in actual_types
        else df
    )
    return accepted_df.select(*expected_types)


def read_table(spark: SparkSession, source: str, name: str, *columns: str) -> DataFrame:
    """Read and validate an input table, optionally restricted to ``columns``.

    ``source`` is a folder containing ``<name>.parquet`` (a file or a dataset), the output folder of an upstream job,
    or ``catalog:<database>`` for tables and views in the session catalog. A bare ``catalog:`` means the current
    database and temporary views. Multiple sources separated by ``;`` are searched in order and the first match is read.
    """
    *preferred_locations, fallback_location = source.split(SOURCE_SEPARATOR)
    for location in preferred_locations:
        if (df := _find_table(spark, location, name, required=False)) is not None:
            return conform_to_schema(df, name, columns)
    return conform_to_schema(
        _find_table(spark, fallback_location, name, required=True), name, columns
    )


def _find_table(
    spark: SparkSession, location: str, name: str, required: bool
) -> DataFrame | None:
    if location.startswith(CATALOG_PREFIX):
        qualified_name = ".".join(
            filter(None, (location.removeprefix(CATALOG_PREFIX), name))
        )
        return (
            spark.read.table(qualified_name)
            if required or spark.catalog.tableExists(qualified_name)
            else None
        )
    folder = Folder(spark, location)
    accepted_partition = f"{name}.parquet/{VALIDATION_PARTITION_COLUMN}={ACCEPTED}"
    if folder.has(accepted_partition):
        # A load with no accepted rows leaves no file to infer the schema from.
        return spark.read.schema(get_schema_ddl(name)).parquet(
            f"{location}/{accepted_partition}"
        )
    parquet_exists = folder.has(f"{name}.parquet")
    saved_df = None if parquet_exists else read_saved_table(spark, location, name)
    return (
        spark.read.parquet(f"{location}/{name}.parquet")
        if saved_df is None and (parquet_exists or required)
        else saved_df
    )


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read and validate several input tables, in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_feeds(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the call header and call transcript feeds, in that order."""
    return read_tables(spark, source, *FEEDS)


def read_reply_logs(spark: SparkSession, source: str) -> dict[Phase, DataFrame]:
    """Read the reply log of every phase."""
    return {phase: read_table(spark, source, phase.log) for phase in PHASES}
