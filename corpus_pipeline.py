"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last preserve the schema of ``docs``. Each accepts an empty table and nulls
in any column; see the operator docstrings for details.

As a script, ``spark-submit corpus_pipeline.py SOURCE OUTPUT`` writes every stage's table to ``OUTPUT``. Rerunning
after an interruption resumes from the first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from topicloom.llm.chain import run_stages
from topicloom.llm.decontamination import drop_contaminated
from topicloom.llm.near_duplicates import drop_near_duplicates
from topicloom.llm.plans import read_corpus_table, token_digests
from topicloom.llm.quality import drop_low_quality
from topicloom.llm.suffix_index import cut_repeated_passages
from topicloom.session import build_session
from topicloom.sources.workspace import new_temp_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def minhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each class of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and recompute ``n_chars``."""
    return cut_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, token ids, and digests of the token ids and decoded text. Null text has no tokens."""
    return token_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("minhash_near_dedup", minhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared directory and read by the next stage."""
    *_, encoded_path = run_stages(
        spark, sf_dir, STAGES, new_temp_path(spark, "corpus")
    ).values()
    return spark.read.parquet(encoded_path)


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    for name, path in run_stages(spark, args.source, STAGES, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
