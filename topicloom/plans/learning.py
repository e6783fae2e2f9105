"""Machine learning jobs trained on call data and historical model output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, lit

from topicloom.learning import clusters, matcher
from topicloom.learning.classifier import learn_labels
from topicloom.learning.labels import category_labels, cue_words, topic_labels
from topicloom.learning.meaning import group_by_meaning
from topicloom.learning.themes import discover_themes
from topicloom.operators.dialogue import get_latest_transcripts
from topicloom.operators.final_list import get_latest_run_id
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.operators.saved_groups import SavedGrouping
from topicloom.operators.similar_topics import pair_columns
from topicloom.sources.output import Output
from topicloom.sources.tables import read_feeds, read_table, read_tables
from topicloom.sources.workspace import materialize


def _read_latest_transcripts(spark: SparkSession, source: str) -> DataFrame:
    return get_latest_transcripts(read_table(spark, source, "call_transcripts"))


def _read_calls_and_categories(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "call_topics", "topic_categories")


def learn_call_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train on historical labels and predict the main category, with a confidence score, for each transcribed call."""
    calls, categories = _read_calls_and_categories(spark, source)
    job_output = Output(spark, output, "call-category")
    labels = category_labels(calls, categories)
    predictions = learn_labels(
        _read_latest_transcripts(spark, source),
        labels,
        job_output,
        max_labels=categories.count(),
        guesses=1,
    )
    return predictions.select(
        "contact_id",
        "held_out",
        get("ranked.labels", 0).alias("category"),
        "ranked.confidence",
    )


def learn_topic_suggestions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    topics: int = 50,
    suggestions: int = 3,
) -> DataFrame:
    """Train on the most frequent topic labels and predict the top ``suggestions`` topics for each transcribed call."""
    labels = topic_labels(read_table(spark, source, "call_topics"))
    predictions = learn_labels(
        _read_latest_transcripts(spark, source),
        labels,
        Output(spark, output, "suggestions"),
        topics,
        suggestions,
    )
    return predictions.select(
        "contact_id", "held_out", col("ranked.labels").alias("suggested_topics")
    )


def learn_cue_words(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 most predictive words per category as candidates for the manually maintained lexicon."""
    return cue_words(
        _read_latest_transcripts(spark, source),
        category_labels(*_read_calls_and_categories(spark, source)),
    )


def learn_topic_matcher(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a synonym matcher on previous runs and return the predicted topic matches in the current run.

    The model is saved as ``lexicon`` and ``match_rates``. The current run's groups are used only for evaluation.
    """
    groups = read_table(spark, source, "consolidated_topics")
    is_current = col("run_id") == lit(get_latest_run_id(groups))
    previous = SavedGrouping(groups.filter(~is_current))
    current = SavedGrouping(groups.filter(is_current))
    job_output = Output(spark, output, "topic-matcher")
    lexicon = job_output.save("lexicon", matcher.learn_lexicon(previous))
    match_rates = job_output.save(
        "match_rates", matcher.learn_match_rates(previous, lexicon)
    )
    scored_pairs = materialize(
        matcher.score_candidates(current.entries, lexicon, match_rates)
    )
    job_output.report("model", **matcher.evaluate_matches(scored_pairs, current))
    return scored_pairs.filter(matcher.is_predicted_match()).select(
        "lang", *pair_columns(), "score"
    )


def cluster_call_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    language: str = "English",
    count: int = 50,
) -> DataFrame:
    """Cluster calls using only their summaries to cross-check the taxonomy.

    Saves each cluster's size and top terms as ``clusters`` and reports cluster purity against the category labels.
    """
    calls, categories = _read_calls_and_categories(spark, source)
    summaries = clusters.latest_summaries(calls, language)
    clustered_texts = clusters.cluster_texts(summaries, count)
    job_output = Output(spark, output, "summary-clusters")
    job_output.save("clusters", clusters.describe_clusters(clustered_texts))
    assignments = job_output.save(
        "call_clusters", clusters.with_cluster(summaries, clustered_texts)
    )
    job_output.report(
        "clusters", **clusters.purity(assignments, category_labels(calls, categories))
    )
    return assignments


def discover_call_themes(
    spark: SparkSession, source: str, output: str | None = None, count: int = 50
) -> DataFrame:
    """Discover themes across all call transcripts to build an initial taxonomy without a language model.

    Returns one row per theme with its call count, top terms and most common language. Each transcribed call is
    assigned one theme, and the assignments are saved as ``call_themes``.
    """
    headers, transcripts = read_feeds(spark, source)
    languages = get_first_row_per_key(
        headers, ["contact_id"], [desc("loaded_at"), desc("lang")]
    ).select("contact_id", "lang")
    themes, assignments = discover_themes(
        get_latest_transcripts(transcripts).join(languages, "contact_id", "left"), count
    )
    Output(spark, output, "call-themes").save("call_themes", assignments)
    return themes


def group_topics_by_meaning(spark: SparkSession, source: str) -> DataFrame:
    """Group vocabulary topics that are assigned to similar calls, regardless of wording or language."""
    return group_by_meaning(
        _read_latest_transcripts(spark, source),
        *_read_calls_and_categories(spark, source)
    )
