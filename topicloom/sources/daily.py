"""Full and per-partition overwrites of tables partitioned by ``data_date``."""

from pyspark.sql import DataFrame

from topicloom.settings import Period
from topicloom.sources.folders import SUCCESS_MARKER_OPTIONS, Folder


def _write(df: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write partitioned by date, rebalancing so small partitions get one file and large ones use many tasks."""
    writer = (
        df.hint("rebalance", "data_date")
        .write.mode("overwrite")
        .options(**SUCCESS_MARKER_OPTIONS)
    )
    writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
        "data_date"
    ).parquet(path)


def write_daily_table(df: DataFrame, path: str) -> None:
    """Overwrite the whole table."""
    _write(df, path, "static")


def overwrite_daily_partitions(df: DataFrame, path: str, period: Period) -> None:
    """Overwrite the partitions in ``period`` with the matching rows of ``df``, leaving all others untouched.

    An existing partition in the period that has no rows in ``df`` is overwritten with an empty file.
    """
    spark = df.sparkSession
    period_df = df.filter(period.holds())
    existing_days = (
        day for day in Folder(spark, path).partitions("data_date") if day.isdigit()
    )
    folders = [
        Folder(spark, f"{path}/data_date={day}")
        for day in existing_days
        if period.first_day <= int(day) <= period.last_day
    ]
    previous_listings = [folder.names() for folder in folders]
    _write(period_df, path, "dynamic")
    # Every write generates new file names, so an unchanged listing means the partition was not overwritten.
    for folder, previous_files in zip(folders, previous_listings):
        if folder.names() == previous_files:
            period_df.drop("data_date").limit(0).write.mode("overwrite").parquet(
                folder.path
            )
