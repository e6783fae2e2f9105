"""Parse and assemble call transcripts and their speaker turns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    count,
    count_if,
    desc,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    substring_index,
    when,
)

from topicloom.functions.text import concat_ordered_lines, split_on_whitespace
from topicloom.operators.ranking import get_first_row_per_key

# Speaker markers that start a turn.
CUSTOMER = "CUSTOMER:"
AGENT = "AGENT:"

MAX_SUMMARY_WORDS = 300

_UTTERANCE_PATTERN = rf"(?s)(.*?)(?={CUSTOMER}|{AGENT}|\z)"


def has_turns(text_col: str = "transcript_masked") -> Column:
    """Return whether the text contains a speaker marker, or null if the text is null."""
    return col(text_col).contains(CUSTOMER) | col(text_col).contains(AGENT)


def extract_speaker_text(speaker: str, text_col: str = "transcript_masked") -> Column:
    """Concatenate all utterances with the ``speaker`` marker, in turn order."""
    return array_join(
        regexp_extract_all(text_col, lit(speaker + _UTTERANCE_PATTERN), 1), " "
    )


def extract_opening_request(text_col: str = "transcript_masked") -> Column:
    """Return the first customer turn, truncated to ``MAX_SUMMARY_WORDS`` words, or null if there is none."""
    words = split_on_whitespace(
        regexp_extract(text_col, CUSTOMER + _UTTERANCE_PATTERN, 1)
    )
    return when(
        col(text_col).contains(CUSTOMER),
        array_join(F.slice(words, 1, MAX_SUMMARY_WORDS), " "),
    )


def get_latest_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return the most recently loaded non-null transcript per call, breaking ties by descending text."""
    with_text = transcripts.filter(col("transcript_masked").isNotNull())
    latest = get_first_row_per_key(
        with_text, ["contact_id"], [desc("loaded_at"), desc("transcript_masked")]
    )
    return latest.select("contact_id", "transcript_masked")


def assemble_turns(conversations: DataFrame) -> DataFrame:
    """Build one speaker-marked transcript per conversation from its distinct ``user`` and ``assistant`` turns."""
    is_customer = col("role") == "user"
    turns = (
        conversations.filter(col("role").isin("user", "assistant"))
        .dropna(subset=["turn", "text"])
        .distinct()
    )
    line = concat(when(is_customer, CUSTOMER).otherwise(AGENT), lit(" "), "text")
    return turns.groupBy("conv_id").agg(
        concat_ordered_lines(line, "turn", "role").alias("transcript"),
        count("*").alias("turns"),
        count_if(is_customer).alias("customer_turns"),
    )


def split_turns(transcripts: DataFrame) -> DataFrame:
    """Split each transcript into one row per turn, dropping any text before the first marker."""
    # Prepend a space so that segment 0 is always the text before the first marker, even if there is none.
    segments = split(concat(lit(" "), "transcript_masked"), f"(?={CUSTOMER}|{AGENT})")
    speaker = substring_index("turn", ":", 1)
    return (
        transcripts.select(
            "contact_id", "loaded_at", posexplode(segments).alias("turn_no", "turn")
        )
        .filter(col("turn_no") > 0)
        .withColumn("speaker", speaker)
        .withColumn(
            "utterance", btrim(substr("turn", length("speaker") + 2), lit(" \t\r\n"))
        )
        .drop("turn")
    )
