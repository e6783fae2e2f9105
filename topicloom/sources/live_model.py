"""Row-by-row requests to a live model from Spark tasks.

Tasks only send requests and record the replies. Spark parses that log and plans retries with the same operators
used for an external runner's logs, then sends the next round of attempts. Each batch is persisted before the next
one starts, so an executor failure or a restart resends at most one batch.
"""

import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from topicloom.functions.text import digest
from topicloom.operators.replies import attach_answers
from topicloom.operators.requests import Prompt
from topicloom.settings import RetryDelays
from topicloom.sources.folders import Folder
from topicloom.sources.reply_log import REPLY_SCHEMA, ReplyLog
from topicloom.sources.workspace import materialize, new_temp_path

SendFn = Callable[[str], tuple[int, str]]

_REQUEST_COLUMNS = ["delay_seconds", "body"]
_ARROW_REPLY_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "body": pa.string(), "received_at": pa.timestamp("us")}
)


def request_id(prompt: Prompt) -> Column:
    """Return the content hash that identifies a request in the :meth:`ModelService.ask` log."""
    return digest(prompt.body())


@dataclass(frozen=True)
class ModelService:
    """A user-supplied model client with its concurrency, retry and batch size settings.

    ``connect`` runs on the executors, once per task and again after an HTTP 401, so fetch auth tokens there.
    It returns a function that sends one JSON request body and returns the HTTP status and the raw reply.
    An ``OSError`` from that function is treated as a connection failure; any other error fails the job.
    """

    connect: Callable[[], SendFn]
    max_parallel: int = 8
    delays: RetryDelays = RetryDelays(longest=900)
    requests_per_instalment: int = 50_000

    def ask(self, df: DataFrame, prompt: Prompt, log_path: str) -> DataFrame:
        """Add ``status_code`` and the phase's answer columns to ``df``, which needs ``user_text`` and ``lang``.

        Requests are deduplicated by content hash, and those already answered in the log at ``log_path`` are
        skipped. All others start again from attempt 1, regardless of earlier failures.
        """
        phase = prompt.phase.keyed_by("request_id")
        df = materialize(df.withColumn("request_id", request_id(prompt)))
        requests_df = df.select("request_id", "lang", "user_text").distinct()
        reply_log = ReplyLog(log_path, requests_df, prompt._replace(phase=phase))
        reply_log.ask_unanswered(self)
        return attach_answers(df, reply_log.read(), phase).drop("request_id")

    def reply_to(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Send the requests from ``max_parallel`` tasks, yielding one DataFrame of replies per batch."""
        schema = f"{requests_df.drop(*_REQUEST_COLUMNS).schema.toNullable().toDDL()}, {REPLY_SCHEMA}"
        send_partition = partial(
            _send_requests, self.connect, self.delays.jitter, time.time()
        )
        for batch_df in _split_into_batches(
            requests_df, ceil(requests_df.count() / self.requests_per_instalment)
        ):
            repartitioned_df = batch_df.repartition(
                self.max_parallel, *requests_df.drop(*_REQUEST_COLUMNS).columns
            )
            yield repartitioned_df.sortWithinPartitions("delay_seconds").mapInArrow(
                send_partition, schema
            )


def _split_into_batches(requests_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition requests into roughly equal batches, each readable without computing the others."""
    if num_batches == 1:
        return [requests_df]
    spark = requests_df.sparkSession
    path = new_temp_path(requests_df.sparkSession, "wave")
    batched_df = requests_df.withColumn(
        "part",
        pmod(xxhash64(*requests_df.drop(*_REQUEST_COLUMNS).columns), num_batches),
    )
    batched_df.repartition("part").write.partitionBy("part").parquet(path)
    reader = spark.read.schema(requests_df.schema)
    return [
        reader.parquet(f"{path}/part={partition}")
        for partition in Folder(spark, path).partitions("part")
    ]


def _send_requests(
    connect: Callable[[], SendFn],
    jitter: float,
    planned_at: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests sequentially, waiting until each one's delay has elapsed."""
    send = None
    for batch in batches:
        replies = []
        for request in batch.select(_REQUEST_COLUMNS).to_pylist():
            not_before = planned_at + request["delay_seconds"] * (
                1 + random.uniform(0, jitter)
            )
            time.sleep(max(0.0, not_before - time.time()))
            send = send or connect()
            try:
                status, body = send(request["body"])
            except OSError:
                status, body = None, None
            if status == 401:
                send = None
            replies.append(
                {"http_status": status, "body": body, "received_at": datetime.now(UTC)}
            )
        key_batch = batch.drop_columns(_REQUEST_COLUMNS)
        reply_batch = pa.RecordBatch.from_pylist(replies, _ARROW_REPLY_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            key_batch.columns + reply_batch.columns,
            key_batch.schema.names + _ARROW_REPLY_SCHEMA.names,
        )
