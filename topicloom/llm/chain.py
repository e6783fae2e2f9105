"""A resumable pipeline of corpus stages, each persisted as a table.

Each table name includes a hash identifying its input, so a stage's output is reused only if it was built from the
same upstream table. Tables are never overwritten, and partial output from interrupted runs is ignored.
"""

import uuid
from collections.abc import Callable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.plans import read_corpus_table
from topicloom.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from topicloom.sources.output import logger

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, source: str, stages: Sequence[tuple[str, Stage]], output: str
) -> dict[str, str]:
    """Run the named stages on the ``documents`` table of ``source`` and return each stage's output path.

    Tables completed in ``output`` by an earlier run on the same ``source`` are reused. Sources are identified by path
    and stages by name, so use a new ``output`` after changing the data or a stage's settings.
    """
    folder, table_paths = Folder(spark, output), {}
    docs = read_corpus_table(spark, source, "documents")
    lineage_key = source
    for name, stage in stages:
        prefix = f"{name}-{xxhash.xxh3_64_hexdigest(lineage_key)}-"
        completed = [
            entry
            for entry in folder.names()
            if entry.startswith(prefix) and folder.is_complete(entry)
        ]
        lineage_key = completed[0] if completed else prefix + uuid.uuid4().hex[:8]
        table_paths[name] = f"{output}/{lineage_key}"
        if not completed:
            stage(spark, docs, source).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                table_paths[name]
            )
        logger.info(
            "%s: %s %s", name, "reused" if completed else "wrote", table_paths[name]
        )
        docs = spark.read.parquet(table_paths[name])
    return table_paths
