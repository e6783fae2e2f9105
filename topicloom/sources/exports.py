"""File exports for users and downstream systems: final lists as CSV and JSON, and model runner requests.

Each final list is a single sorted file, streamed by one task from a sort that can spill to disk. Runs are written
in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    stack,
    struct,
    to_json,
    when,
)

from topicloom.functions.topics import numbered_line
from topicloom.session import get_shuffle_partitions

NUM_REQUEST_FILES = 8

# RFC 4180 with whitespace preserved, for compatibility with spreadsheets.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _repartition_by_run(rows: DataFrame) -> DataFrame:
    """Repartition by run with an explicit count, as AQE coalesces by size while the cost here is per file."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), "run_id")


def _create_per_run_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    return writer.partitionBy("run_id")


def write_csv_exports(final_df: DataFrame, runs_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per run, sorted by topic. A run with no topics gets only the header."""
    columns = final_df.drop("run_id").columns
    headers_df = runs_df.select(
        "run_id", lit(0).alias("part"), *(lit(name).alias(name) for name in columns)
    )
    lines_df = headers_df.union(
        final_df.select(
            "run_id", lit(1), *(col(name).cast("string") for name in columns)
        )
    )
    sorted_df = (
        _repartition_by_run(lines_df)
        .sortWithinPartitions("run_id", "part", "topic")
        .drop("part")
    )
    _create_per_run_writer(sorted_df).options(**CSV_DIALECT).option(
        "header", "false"
    ).csv(path)


def write_tag_arrays(final_df: DataFrame, runs_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one UTF-8 file per run, containing a JSON array of tags and descriptions.

    Objects are written one per line in tag order, including null fields. A run with no topics gets an empty array.
    """
    tag_json = to_json(
        struct(col("topic").alias("tag"), "description"), {"ignoreNullFields": "false"}
    )
    header_part, body_part, footer_part = range(3)
    brackets_df = runs_df.select(
        "run_id",
        stack(*map(lit, (2, header_part, "[", footer_part, "]"))).alias("part", "line"),
    )
    sort_cols = ["part", "topic"]
    next_part = lead("part").over(Window.partitionBy("run_id").orderBy(*sort_cols))
    comma = when((col("part") == body_part) & (next_part == body_part), ",").otherwise(
        ""
    )
    lines_df = (
        final_df.select(
            "run_id", "topic", lit(body_part).alias("part"), tag_json.alias("line")
        )
        .unionByName(brackets_df, allowMissingColumns=True)
        .transform(_repartition_by_run)
        .withColumn("line", concat("line", comma))
        .sortWithinPartitions("run_id", *sort_cols)
    )
    _create_per_run_writer(lines_df.select("run_id", "line")).text(path)


def read_tag_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_tag_arrays` line by line, numbering the records in file order."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "value",
        regexp_extract("_metadata.file_path", r"/run_id=(-?\d+)/[^/]+$", 1)
        .cast("bigint")
        .alias("run_id"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line_no"),
    )
    file_order_window = Window.partitionBy("run_id").orderBy(
        "file_block_start", "line_no"
    )
    return (
        lines_df.filter(col("value").startswith("{"))
        .withColumn("record_no", row_number().over(file_order_window))
        .withColumn("record", from_json("value", "tag string, description string"))
        .select("run_id", "record_no", "record.*")
    )


def write_topic_lists(vocabulary_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with numbered topic lists as text, partitioned by ``level1``.

    A long list is split across several files and tasks. Read the files in name order to get the list in order.
    """
    sorted_df = vocabulary_df.orderBy("level1", "topic_index").select(
        "level1", numbered_line()
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("level1").text(path)


def write_requests(
    requests_df: DataFrame,
    key_cols: Sequence[str],
    path: str,
    num_files: int = NUM_REQUEST_FILES,
) -> None:
    """Overwrite ``path`` with JSON Lines ``{"request": {key}, "body": {...}}``, split evenly into ``num_files`` files.

    Each worker processes one file, so ``num_files`` also sets the runner's request concurrency.
    """
    line = concat(
        lit('{"request":'),
        to_json(struct(*key_cols)),
        lit(',"body":'),
        "body",
        lit("}"),
    )
    requests_df.select(line).repartition(num_files).write.mode("overwrite").text(path)
