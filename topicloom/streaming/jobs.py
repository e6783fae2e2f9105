"""Streaming jobs. Each takes streaming DataFrames and a folder, and returns a :class:`StreamJob`.

All of them survive a stop at any point: the checkpoint replays the unfinished batch under its old number, and
writing a batch number again replaces that batch. Their results do not depend on where batches begin and end.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from topicloom.functions.arrays import distinct_values
from topicloom.functions.dates import utc_ntz_to_timestamp, weekday_name
from topicloom.functions.labels import first_matching_label
from topicloom.operators.joins import adaptive_skew_join
from topicloom.operators.ranking import get_first_row_per_key, get_top_rows
from topicloom.operators.replies import (
    union_phases,
    decode,
    decode_within_attempt_limit,
)
from topicloom.operators.selection import (
    SELECTED_COLUMNS,
    filter_eligible_headers,
    filter_eligible_transcripts,
)
from topicloom.operators.vocabulary import explode_mentions, filter_well_formed
from topicloom.settings import MIN_MENTIONS, QUARTER, TOPIC, Period, Phase, Selection
from topicloom.sources.stored import MergeFn, MergeOnReadTable, latest_by
from topicloom.sources.workspace import materialize

FEED_LATENESS = "1 hour"
CALL_SALT_BUCKETS = 8


class StreamJob(NamedTuple):
    """A job that only lacks its trigger and start, and a function that reads its output table as it is now."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def _create_stream_writer(rows: DataFrame, folder: str, mode: str) -> DataStreamWriter:
    return rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def _create_table(
    like: DataFrame, folder: str, merge: MergeFn | None = None, name: str = "table"
) -> MergeOnReadTable:
    schema = ", ".join(f"{column} {kind}" for column, kind in like.dtypes)
    return MergeOnReadTable(like.sparkSession, f"{folder}/{name}", schema, merge)


def _upsert_aggregate(aggregate: DataFrame, folder: str, *key: str) -> StreamJob:
    """Upsert the rows of a streaming aggregate that each batch changes."""
    table = _create_table(aggregate, folder, latest_by(*key))
    return StreamJob(
        _create_stream_writer(aggregate, folder, "update").foreachBatch(table.upsert),
        table.read,
    )


def _deduplicate_replies(
    replies: DataFrame, key: list[str], max_lateness: str | None
) -> DataFrame:
    """Drop repeated replies. With ``max_lateness``, ids are forgotten after that long and later replies dropped."""
    if max_lateness is None:
        return replies.dropDuplicates(key)
    timed = replies.withColumn(
        "event_time", utc_ntz_to_timestamp("received_at")
    ).withWatermark("event_time", max_lateness)
    return timed.dropDuplicatesWithinWatermark(key).drop("event_time")


def daily_call_counts(
    headers: DataFrame, folder: str, period: Period = QUARTER
) -> StreamJob:
    """Distinct calls per day and language. The period bounds the state, so no header is ever too late."""
    key = ["data_date", "lang"]
    calls = headers.filter(period.holds()).select(*key, "contact_id").dropDuplicates()
    counts = calls.groupBy(*key).agg(
        weekday_name().alias("weekday"), count("*").alias("calls")
    )
    return _upsert_aggregate(counts, folder, *key)


def select_calls(
    headers: DataFrame,
    transcripts: DataFrame,
    folder: str,
    selection: Selection = Selection(),
    max_wait: timedelta = timedelta(days=7),
    max_lateness: str = FEED_LATENESS,
    salts: int = CALL_SALT_BUCKETS,
) -> StreamJob:
    """Append each pair of a header and transcript loaded within ``max_wait`` of each other, once both are in.

    The feeds must arrive in load order, give or take ``max_lateness``. A row leaves the state as soon as the
    watermark shows that it can no longer find a partner. The transcripts of one call are spread over ``salts`` keys,
    each with a copy of its narrow header, so a late header counts that many times among the dropped rows.
    """

    def timed(feed: DataFrame, side: str, *columns: str) -> DataFrame:
        times = (
            col("loaded_at").alias(f"{side}_loaded"),
            utc_ntz_to_timestamp("loaded_at").alias(f"{side}_time"),
        )
        return feed.select("contact_id", *columns, *times).withWatermark(
            f"{side}_time", max_lateness
        )

    def near(time: str, span: timedelta) -> Column:
        header_time = col(f"header_{time}")
        return col(f"transcript_{time}").between(
            header_time - lit(span), header_time + lit(span)
        )

    left = timed(
        filter_eligible_headers(headers, selection), "header", "data_date", "lang"
    )
    right = timed(
        filter_eligible_transcripts(transcripts, selection),
        "transcript",
        "transcript_masked",
    )
    left = left.withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    right = right.withColumn(
        "own_salt", pmod(F.hash("transcript_loaded", "transcript_masked"), lit(salts))
    )
    same_key = (col("contact_id") == col("call")) & (col("salt") == col("own_salt"))
    # The wall clock decides. The looser bound on event time, whose days follow the session's zone, frees the state.
    in_time = near("loaded", max_wait) & near("time", max_wait + timedelta(hours=2))
    pairs = left.join(right.withColumnRenamed("contact_id", "call"), same_key & in_time)
    pairs = pairs.select(
        *SELECTED_COLUMNS,
        greatest("header_loaded", "transcript_loaded").alias("ready_at"),
    )
    path = f"{folder}/table"
    writer = (
        _create_stream_writer(pairs, folder, "append")
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer, lambda: pairs.sparkSession.read.schema(pairs.schema).parquet(path)
    )


def call_answers(log: DataFrame, folder: str) -> StreamJob:
    """Each call's accepted answer, or whether it is still ``waiting`` or ``exhausted``.

    The better of two replies is the same whichever comes first, so the table itself is all the state there is.
    """
    state = first_matching_label(
        {
            "answered": col("answered"),
            "exhausted": col("attempt") == TOPIC.max_attempts,
        },
        "waiting",
    )
    replies = decode_within_attempt_limit(log, TOPIC).select(
        "contact_id",
        state.alias("state"),
        when(col("answered"), col("reply_id")).alias("reply_id"),
        "short_summary",
        "topics",
        "attempt",
    )

    def best(rows: DataFrame) -> DataFrame:
        is_open = col("state") != "answered"
        is_waiting = col("state") == "waiting"
        return get_first_row_per_key(
            rows, ["contact_id"], [is_open, is_waiting, "attempt", "reply_id"]
        )

    table = _create_table(replies, folder, best)
    writer = _create_stream_writer(replies, folder, "append").foreachBatch(
        lambda rows, batch: table.upsert(best(rows), batch)
    )
    return StreamJob(writer, lambda: table.read().drop("attempt"))


def vocabulary(
    calls: DataFrame,
    categories: DataFrame,
    folder: str,
    min_mentions: int = MIN_MENTIONS,
) -> StreamJob:
    """The counted vocabulary, with when each entry was first and last seen. ``categories`` is static."""
    counts = (
        filter_well_formed(explode_mentions(calls, "lang", "saved_at"), categories)
        .groupBy("lang", "topic", "level1")
        .agg(
            count("*").alias("mentions"),
            F.min("saved_at").alias("first_seen"),
            F.max("saved_at").alias("last_seen"),
        )
    )
    return _upsert_aggregate(
        counts.filter(col("mentions") >= min_mentions), folder, "lang", "topic"
    )


def unknown_topics(
    calls: DataFrame, known: DataFrame, folder: str, min_calls: int = 3
) -> StreamJob:
    """Append one alert for each topic outside the static ``known`` once ``min_calls`` calls have raised it.

    Calls must arrive in the order of saving. Only the first ``min_calls`` calls of a topic are remembered.
    """
    raised = calls.select(
        explode(distinct_values("topics")).alias("topic"), "contact_id", "saved_at"
    )

    def earliest(rows: DataFrame) -> DataFrame:
        per_call = rows.groupBy("topic", "contact_id").agg(
            F.min("saved_at").alias("saved_at")
        )
        return get_top_rows(
            per_call, ["topic"], ["saved_at", "contact_id"], min_calls
        ).drop("place")

    def due(first_calls: DataFrame) -> DataFrame:
        times = F.min("saved_at").alias("first_seen"), F.max("saved_at").alias(
            "alerted_at"
        )
        counted = first_calls.groupBy("topic").agg(*times, count("*").alias("calls"))
        return counted.filter(col("calls") == min_calls).drop("calls")

    sightings = _create_table(raised, folder, earliest, "sightings")
    alerts = _create_table(due(raised), folder)

    def alert(rows: DataFrame, batch: int) -> None:
        settled = known.select("topic").union(alerts.read(before=batch).select("topic"))
        fresh = materialize(earliest(rows).join(settled, "topic", "anti"))
        remembered = sightings.read(before=batch).join(fresh, "topic", "semi")
        alerts.upsert(due(earliest(fresh.union(remembered))), batch)
        sightings.upsert(fresh, batch)

    return StreamJob(
        _create_stream_writer(raised, folder, "append").foreachBatch(alert), alerts.read
    )


def reply_health(
    log: DataFrame, folder: str, max_lateness: str | None = None
) -> StreamJob:
    """Answer, throttling and authorisation figures over a sliding hour, every quarter of an hour.

    By default no reply is too late; ``max_lateness`` (such as ``"30 days"``) trades that for bounded state.
    """
    status = col("http_status")
    replies = decode(log, TOPIC).select("reply_id", "received_at", status, "answered")
    figures = (
        _deduplicate_replies(replies, ["reply_id"], max_lateness)
        .groupBy(
            window("received_at", "1 hour", "15 minutes")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("replies"),
            count_if("answered").alias("answered"),
            count_if(status == 429).alias("throttled"),
            count_if(status == 401).alias("unauthorized"),
        )
        .withColumn("answer_rate", col("answered") / col("replies"))
    )
    return _upsert_aggregate(figures, folder, "window_start")


def throttle_episodes(
    logs: dict[Phase, DataFrame],
    folder: str,
    max_gap: timedelta = timedelta(minutes=5),
    max_lateness: str | None = None,
) -> StreamJob:
    """Per phase, the bursts of status 429: replies that follow each other within ``max_gap``.

    A session window would send all replies of a phase to one task. They are counted in slots as long as the gap
    instead, within which no episode can end. A batch's slots, a few hundred a day whatever the traffic, are chained
    with the stored episodes of the same days, so that a late reply can extend or unite them. Only those are written.
    """
    key, gap = ["phase", "started_at"], lit(max_gap)
    span = [
        fold(name).alias(name)
        for name, fold in {
            "started_at": F.min,
            "ended_at": F.max,
            "replies": F.sum,
        }.items()
    ]

    def throttled(log: DataFrame, _: Phase) -> DataFrame:
        return log.filter(col("http_status") == 429).select("reply_id", "received_at")

    def each_day(spans: DataFrame) -> DataFrame:
        first = (col("started_at") - gap).cast("date")
        last = (col("ended_at") + gap).cast("date")
        return spans.withColumn(
            "day", explode(sequence(unix_date(first), unix_date(last)))
        )

    def chained(spans: DataFrame) -> DataFrame:
        in_time = Window.partitionBy("phase").orderBy("started_at")
        reached = F.max("ended_at").over(
            in_time.rowsBetween(Window.unboundedPreceding, -1)
        )
        opened = spans.withColumn("after_gap", col("started_at") > reached + gap)
        numbered = opened.withColumn("episode", count_if("after_gap").over(in_time))
        return numbered.groupBy("phase", "episode").agg(*span).drop("episode")

    def extend(arrived: DataFrame, batch: int) -> None:
        slot = window("started_at", f"{max_gap.total_seconds()} seconds")
        slots = materialize(arrived.groupBy("phase", slot).agg(*span).drop("window"))
        nearby = adaptive_skew_join(
            each_day(table.read(before=batch)),
            each_day(slots),
            ["phase", "day"],
            "semi",
        )
        touched = nearby.drop("day").distinct()
        # An episode that is absorbed by an earlier one stays behind with no replies, which deletes it.
        changes = chained(slots.union(touched)).union(
            touched.withColumn("replies", lit(0))
        )
        table.upsert(get_first_row_per_key(changes, key, [desc("replies")]), batch)

    replies = _deduplicate_replies(
        union_phases(logs, throttled), ["phase", "reply_id"], max_lateness
    )
    moments = replies.selectExpr(
        "phase", "received_at AS started_at", "received_at AS ended_at", "1L AS replies"
    )
    table = _create_table(
        moments, folder, lambda rows: latest_by(*key)(rows).filter(col("replies") > 0)
    )
    return StreamJob(
        _create_stream_writer(moments, folder, "append").foreachBatch(extend),
        table.read,
    )
