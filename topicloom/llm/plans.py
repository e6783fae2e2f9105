"""Ready-to-run corpus jobs. Each takes ``(spark, source)``, where ``source`` is a directory of ``<table>.parquet``.

The jobs report digests instead of full texts. Call the operators directly to get texts, spans and ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
)

from topicloom.llm.bpe import encode_texts
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.html_text import extract_main_text
from topicloom.llm.language_id import fit_language_model, identify_languages
from topicloom.llm.near_duplicates import near_duplicate_classes
from topicloom.llm.quality import BASE_RULES, assess_quality
from topicloom.llm.recompression import remove_repeated_words
from topicloom.llm.sharding import assign_shards
from topicloom.llm.suffix_index import remove_repeated_bytes

TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once in the corpus, and return per-document counts and digests."""
    cleaned = remove_repeated_words(_read_texts(spark, source))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding one third of the documents (flagged ``held_out``) from training.

    Documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality signals, whether it is too short or repetitive, and whether all rules pass."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(_read_texts(spark, source)).select(
        "doc_id", *signals, base_failed, "kept", "failed_rules"
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 200-byte strings that occur more than once in the corpus, and return per-document counts and digests."""
    cleaned = remove_repeated_bytes(_read_texts(spark, source))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("text", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag one document per class to keep."""
    return near_duplicate_classes(_read_texts(spark, source))


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count; return a manifest of size, checksum and position."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("long") + 1).alias("size")
    assigned = assign_shards(
        _read_texts(spark, source).select(
            "doc_id", size, crc32(content).alias("text_crc32")
        )
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, the token count, digests of the token ids and the decoded text, and the token ``ids``.

    The tokenizer defaults to ``TOKENIZER_FILENAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return encode_texts(
        docs.select("doc_id", "text"), tokenizer_file, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return token_digests(_read_texts(spark, source)).drop("ids")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_contamination(
        _read_texts(spark, source), read_corpus_table(spark, source, "benchmark")
    )
