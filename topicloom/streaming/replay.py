"""Run a streaming job until it has caught up: backfill historical data, then process new files in its inbox folders.

Historical data is split into replay batches (deliveries) at time boundaries shared by all tables. The batches are
moved to the inbox folders one at a time. For each, the job starts, processes all available data and stops, as it
would under a scheduler, so state growth and eviction match production.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from topicloom.functions.dates import utc_ntz_to_timestamp
from topicloom.session import session_settings
from topicloom.sources.folders import Folder
from topicloom.sources.output import Output
from topicloom.sources.tables import TABLE_SCHEMAS, read_table, get_schema_ddl
from topicloom.streaming.jobs import StreamJob

ARRIVAL_TIME_COLUMNS = ("loaded_at", "saved_at", "received_at")

# State is stored on disk. Its partition count is fixed to the session's shuffle partition count on the first run.
_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job emits rows just because the watermark advances, so eviction can wait for the next micro-batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_input_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files recursively from ``path`` as a stream, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def run_until_caught_up(
    source: str,
    tables: list[str],
    output: Output,
    job_factory: Callable[..., StreamJob],
    deliveries: int = 3,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Run a job on all available input and return its output table.

    ``job_factory`` receives one stream per table and the output ``folder``. The first run for an ``output`` replays
    ``tables`` from ``source`` in arrival order, excluding the columns in ``unread``. Later runs do not reread the
    source: they resume any interrupted replay and process new files in ``inbox/<table>``. The ``stream`` report
    records the number of input rows and the number dropped as late.
    """
    spark = output.spark
    folder = Folder(spark, output.folder)
    if not folder.has("inbox"):
        _write_replay_batches(
            {table: read_table(spark, source, table).drop(*unread) for table in tables},
            output,
            deliveries,
        )
    for table in tables:
        folder.make(f"inbox/{table}")

    job = job_factory(
        *(
            read_input_stream(spark, output.path(f"inbox/{table}"), table)
            for table in tables
        ),
        folder=output.folder,
    )
    pending_batches = {
        table: Folder(spark, output.path(f"waiting/{table}")).partitions("delivery")
        for table in tables
    }
    progress_updates = []
    for replay_batch_id in sorted(set().union(*pending_batches.values()), key=int) or [
        None
    ]:
        for table in tables:
            if replay_batch_id in pending_batches[table]:
                folder.move(
                    f"waiting/{table}/delivery={replay_batch_id}",
                    f"inbox/{table}/history-{replay_batch_id}",
                )
        with session_settings(spark, _STREAMING_CONF):
            query = job.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        progress_updates += query.recentProgress
    late_row_count = sum(
        operator.numRowsDroppedByWatermark
        for progress in progress_updates
        for operator in progress.stateOperators
    )
    output.report(
        "stream",
        rows=sum(progress.numInputRows for progress in progress_updates),
        dropped_as_late=late_row_count,
    )
    return job.read()


def _arrival_time_micros(table: str) -> Column:
    return unix_micros(
        utc_ntz_to_timestamp(
            next(
                column
                for column in ARRIVAL_TIME_COLUMNS
                if column in TABLE_SCHEMAS[table]
            )
        )
    )


def _write_replay_batches(
    source_tables: dict[str, DataFrame], output: Output, deliveries: int
) -> None:
    """Write the tables to ``waiting/``, partitioned by arrival time into replay batches of roughly equal size."""
    arrival_times = reduce(
        DataFrame.union,
        (
            df.select(_arrival_time_micros(table).alias("time"))
            for table, df in source_tables.items()
        ),
    )
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = arrival_times.agg(percentile_approx("time", quantiles)).first()[0]
    if upper_bounds and len(set(upper_bounds)) < deliveries:
        # One timestamp has more than a batch's share of rows and cannot be split, so use distinct timestamps instead.
        upper_bounds = (
            arrival_times.distinct()
            .agg(percentile_approx("time", quantiles))
            .first()[0]
        )
    for table, df in source_tables.items():
        replay_batch_id = sum(
            (
                (_arrival_time_micros(table) > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            lit(0),
        )
        writer = (
            df.withColumn("delivery", replay_batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy("delivery").parquet(output.path(f"waiting/{table}"))
