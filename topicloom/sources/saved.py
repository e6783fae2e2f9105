"""Output tables of the mining phases, and a reader that adapts them as inputs for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    convert_timezone,
    lit,
    sort_array,
    to_json,
    xxhash64,
)

from topicloom.functions.text import concat_ordered_lines
from topicloom.settings import MiningSettings
from topicloom.sources.folders import Folder
from topicloom.sources.output import Output

CALL_REPLIES = "call_replies"
GENERATED = "topics_generated"
VOCABULARY = "vocabulary"
GROUPED = "topics_grouped"
MEMBERS = "group_members"
CONSOLIDATED = "topics_consolidated"
FINALIZED = "topics_finalized"

_SAVED_TABLE_NAMES = {
    "topic_replies": CALL_REPLIES,
    "call_topics": GENERATED,
    "run_vocabulary": VOCABULARY,
    "consolidated_topics": CONSOLIDATED,
}


def _with_default_column(df: DataFrame, column: str, default: Column) -> DataFrame:
    return df if column in df.columns else df.withColumn(column, default)


def read_saved_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read an upstream job's output in ``folder`` as the input table ``name``, or return None if it is unavailable.

    For generated topics, a missing ``saved_at`` defaults to the file modification time. A vocabulary with no
    ``run_id`` gets the default run ID.
    """
    saved_name = _SAVED_TABLE_NAMES.get(name)
    if saved_name is None or not Folder(spark, folder).is_complete(saved_name):
        return None
    output = Output(spark, folder, saved_name)
    if saved_name == CALL_REPLIES:
        return spark.read.parquet(output.path(saved_name))
    df = output.read(saved_name)
    if saved_name == GENERATED:
        modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
        return _with_default_column(
            df, "saved_at", convert_timezone(None, lit("UTC"), modified_at)
        )
    if saved_name == VOCABULARY:
        return _with_default_column(
            df, "run_id", lit(MiningSettings.run_id).cast("bigint")
        )
    if "topics_list" in df.columns:
        return _with_default_column(
            df, "group_id", xxhash64("run_id", "lang", to_json("index_group"))
        )
    member_lists_df = (
        output.read(MEMBERS)
        .groupBy("group_id")
        .agg(
            sort_array(collect_list("topic_index")).alias("index_group"),
            concat_ordered_lines(col("topic"), "topic_index").alias("topics_list"),
        )
    )
    return df.join(member_lists_df, "group_id", "left")
