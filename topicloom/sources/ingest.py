"""Ingestion of upstream files: transcript exports (CSV) and model runner logs (JSON Lines).

Each load parses its files once and commits accepted and quarantined rows together, as the partitions
``shelf=accepted`` and ``shelf=quarantine`` of one Parquet dataset. Reading the dataset as an input table returns
only the accepted rows.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, when
from pyspark.sql.types import StructType

from topicloom.functions.strict_json import with_json_record
from topicloom.operators.feeds import classify_transcript
from topicloom.operators.joins import adaptive_skew_join
from topicloom.settings import Phase
from topicloom.sources.exports import CSV_DIALECT
from topicloom.sources.folders import Folder
from topicloom.sources.tables import (
    ACCEPTED,
    TABLE_SCHEMAS,
    QUARANTINE,
    VALIDATION_PARTITION_COLUMN,
    get_schema_ddl,
)


def _write_validation_partitions(
    df: DataFrame, is_accepted: Column, path: str, mode: str
) -> None:
    labeled_df = df.withColumn(
        VALIDATION_PARTITION_COLUMN, when(is_accepted, ACCEPTED).otherwise(QUARANTINE)
    )
    labeled_df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        VALIDATION_PARTITION_COLUMN
    ).parquet(path)


def _read_validation_partition(
    spark: SparkSession, path: str, partition: str, schema: StructType
) -> DataFrame:
    Folder(spark, path).make(f"{VALIDATION_PARTITION_COLUMN}={partition}")
    return spark.read.schema(schema).parquet(
        f"{path}/{VALIDATION_PARTITION_COLUMN}={partition}"
    )


def load_transcripts(
    spark: SparkSession, source_path: str, table_path: str, line_sep: str = "\n"
) -> tuple[DataFrame, DataFrame]:
    """Load transcript CSV exports, overwriting ``table_path``, and return the accepted and quarantined rows.

    Text is preserved exactly, including line breaks. Every row gets a ``verdict``; rows that do not match the
    declared schema are ``malformed`` and keep their ``raw_record``. A file with a mismatched header fails the load.
    """
    # Spark reads a quoted empty string as null unless nullValue is overridden. Unquoted empty fields are always null.
    null_sentinel = uuid.uuid4().hex
    df = (
        spark.read.schema(f"{get_schema_ddl('call_transcripts')}, raw_record string")
        .options(**CSV_DIALECT | {"lineSep": line_sep})
        .csv(
            source_path,
            multiLine=True,
            enforceSchema=False,
            nullValue=null_sentinel,
            columnNameOfCorruptRecord="raw_record",
        )
    )
    is_malformed = (
        col("raw_record").isNotNull()
        | col("contact_id").isNull()
        | col("loaded_at").isNull()
    )
    df = df.withColumn(
        "verdict", when(is_malformed, "malformed").otherwise(classify_transcript())
    )
    _write_validation_partitions(df, col("verdict") == "ok", table_path, "overwrite")
    accepted_df, quarantine_df = (
        _read_validation_partition(spark, table_path, partition, df.schema)
        for partition in (ACCEPTED, QUARANTINE)
    )
    return accepted_df.drop("raw_record"), quarantine_df


def init_reply_log(spark: SparkSession, path: str) -> None:
    """Create the accepted partition so that ``path`` is readable as a reply table before the first load."""
    Folder(spark, path).make(f"{VALIDATION_PARTITION_COLUMN}={ACCEPTED}")


def load_replies(
    spark: SparkSession, source_path: str, table_path: str, phase: Phase
) -> tuple[DataFrame, DataFrame]:
    """Append the JSON Lines logs under ``source_path`` to ``table_path``, and return the reply table and quarantine.

    The load is idempotent: replies and malformed lines already in the table are skipped. A line is malformed unless
    it is one complete JSON object that matches the log schema and has all the fields that identify its reply.
    """
    lines_df = spark.read.text(
        source_path, lineSep="\n", recursiveFileLookup=True
    ).filter(col("value").rlike(r"\S"))
    parsed_df = with_json_record(
        lines_df, "reply", col("value"), get_schema_ddl(phase.log)
    )
    not_null_checks = [
        col("reply")[name].isNotNull()
        for name in ("reply_id", *phase.key, "attempt", "received_at")
    ]
    is_valid = least(*not_null_checks)
    incoming_df = parsed_df.select(
        *(
            when(is_valid, col("reply")[name]).alias(name)
            for name in TABLE_SCHEMAS[phase.log]
        ),
        when(~is_valid, col("value")).alias("raw_line"),
    ).distinct()

    def read_partitions() -> tuple[DataFrame, DataFrame]:
        accepted_df, quarantine_df = (
            _read_validation_partition(spark, table_path, partition, incoming_df.schema)
            for partition in (ACCEPTED, QUARANTINE)
        )
        return accepted_df.drop("raw_line"), quarantine_df.select("raw_line")

    replies_df, malformed_df = read_partitions()
    join_keys = ["reply_id", "raw_line"]
    existing_df = replies_df.select("reply_id").unionByName(
        malformed_df, allowMissingColumns=True
    )
    new_df = adaptive_skew_join(incoming_df, existing_df, join_keys, "anti")
    _write_validation_partitions(new_df, col("raw_line").isNull(), table_path, "append")
    return read_partitions()
