"""The output folder of a job: its tables, exports and reports."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from topicloom.sources.workspace import new_temp_path

# Spark config key for the file format of saved tables. Any Spark format that preserves nested types works.
TABLE_FORMAT_KEY = "spark.topicloom.tableFormat"

logger = logging.getLogger("topicloom")


class Output:
    """A job's output location. Defaults to a new folder named after ``job_name`` in the shared workspace."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, job_name)
        self._format = spark.conf.get(TABLE_FORMAT_KEY, "parquet")

    def path(self, name: str) -> str:
        """Return the path of a table or export."""
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name``, including its schema, and read it back."""
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).save(
            self.path(name), self._format
        )
        return self.spark.read.load(self.path(name), self._format, df.schema)

    def read(self, name: str) -> DataFrame:
        """Read a previously saved table."""
        return self.spark.read.load(self.path(name), self._format)

    def report(self, name: str, /, **metrics) -> None:
        """Log a step's metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        logger.info("%s: %s", name, metrics_json)
        Folder(self.spark, self.path("reports")).write_text(
            f"{name}.json", metrics_json + "\n"
        )
