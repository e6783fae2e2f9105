"""The retry loop for model requests, with a persisted reply log as its only state."""

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from topicloom.operators.replies import get_first_successful_replies
from topicloom.operators.requests import Prompt
from topicloom.operators.retries import plan_retries
from topicloom.settings import INITIAL_SEED, RetryDelays
from topicloom.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from topicloom.sources.workspace import materialize_partitioned

REPLY_SCHEMA = "http_status int, body string, received_at timestamp_ntz"

_FIRST_ATTEMPT = {"seed": INITIAL_SEED, "delay_seconds": 0}


class Model(Protocol):
    """Interface for a model backend, such as a row-by-row service, a batch endpoint or a replay of recorded replies."""

    delays: RetryDelays

    def reply_to(self, requests_df: DataFrame) -> Iterable[DataFrame]:
        """Return one reply per request. Requests have key columns, ``attempt``, ``delay_seconds`` and a JSON ``body``.

        Replies have the key columns, ``attempt`` and the columns of ``REPLY_SCHEMA``, and may be returned in several
        batches. Each batch is evaluated once and persisted before the next is requested.
        """


class ReplyLog:
    """An append-only log at ``path`` of the replies to ``requests_df``.

    ``requests_df`` has one row per phase key, with ``lang`` and ``user_text``. Every reply records its ``run`` and
    its ``attempt`` within that run, both 1-based.
    """

    def __init__(self, path: str, requests_df: DataFrame, prompt: Prompt):
        self._path = path
        self._requests = requests_df
        self._prompt = prompt
        key_ddl = requests_df.select(*prompt.phase.key).schema.toNullable().toDDL()
        self._schema = (
            f"reply_id bigint, {key_ddl}, run int, attempt int, {REPLY_SCHEMA}"
        )
        Folder(requests_df.sparkSession, path).make("")

    def read(self) -> DataFrame:
        """Read all replies logged so far."""
        return self._requests.sparkSession.read.schema(self._schema).parquet(self._path)

    def ask_unanswered(self, model: Model) -> int:
        """Send all unanswered requests in a new run and return the run number.

        Each request with no successful reply in the log starts at attempt 1, regardless of earlier runs, and is
        retried until it succeeds or reaches the phase's attempt limit.
        """
        phase = self._prompt.phase
        key_cols = list(self._prompt.phase.key)
        reply_count, last_run = self.read().agg(count("*"), F.max("run")).first()
        run = (last_run or 0) + 1

        pending_df = self._requests.withColumns(
            {name: lit(value) for name, value in _FIRST_ATTEMPT.items()}
        )
        if reply_count:
            pending_df = pending_df.join(
                get_first_successful_replies(self.read(), phase), key_cols, "anti"
            )
        for attempt in range(1, phase.max_attempts + 1):
            pending_df = materialize_partitioned(pending_df)
            if pending_df.isEmpty():
                break
            self._send(pending_df, model, run, attempt)
            pending_df = self._still_due(pending_df, model.delays, run, attempt)
        return run

    def _send(
        self, pending_df: DataFrame, model: Model, run: int, attempt: int
    ) -> None:
        key_cols = self._prompt.phase.key
        body = self._prompt.body(col("seed"))
        requests_df = pending_df.select(
            *key_cols,
            lit(attempt).alias("attempt"),
            "delay_seconds",
            body.alias("body"),
        )
        metadata_cols = {
            "run": lit(run),
            "reply_id": xxhash64(*key_cols, lit(run), "attempt"),
        }
        for replies_df in model.reply_to(requests_df):
            replies_df.withColumns(metadata_cols).write.mode("append").options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet(self._path)

    def _still_due(
        self, sent_df: DataFrame, delays: RetryDelays, run: int, attempt: int
    ) -> DataFrame:
        """Return the requests to retry after this attempt. Only reply outcomes are shuffled, not the request text.

        Earlier attempts need not be parsed again: their only remaining state is the seed, which each reseed increments.
        """
        phase = self._prompt.phase
        replies_df = self.read().filter(
            (col("run") == run) & (col("attempt") == attempt)
        )
        seed_increment = (col("next_seed") - INITIAL_SEED).alias("reseeds")
        retry_plan_df = plan_retries(replies_df, phase, delays).select(
            *phase.key, seed_increment, "delay_seconds"
        )
        failed_df = sent_df.drop("delay_seconds").join(retry_plan_df, list(phase.key))
        return failed_df.withColumn("seed", col("seed") + col("reseeds")).drop(
            "reseeds"
        )
