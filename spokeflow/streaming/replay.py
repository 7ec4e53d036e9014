"""Replay a stored table through a streaming job, processing each row exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow.sources.batches import Feed, IngestionLog
from spokeflow.sources.locations import Location, is_local
from spokeflow.streaming.sinks import StreamingJob

STREAM_SETTINGS = {
    # State grows with the number of routes, rentals and bikes, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write and delete, and only feeds a progress metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits for the watermark to emit output, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Start streams one at a time, because each startup temporarily modifies the shared session config.
_STREAM_START_LOCK = Lock()

_JobBuilder = Callable[[DataFrame, Location], StreamingJob]


class LateInputError(Exception):
    """Raised when a watermark has dropped late rows and the output must be rebuilt."""


def replay(
    feed: Feed, output: Location, build_job: _JobBuilder, in_order: bool = True
) -> DataFrame:
    """Stream the feed's new rows through a job in bounded batches and return the job's result.

    Rerunning with the same ``output`` resumes interrupted work, then processes newly added rows. If ``in_order`` is
    false (the job does not require arrival order), a multi-file table is read in place. Otherwise the rows are
    staged in batches, which are deleted after processing.
    """
    inbox = IngestionLog(output / "inbox", feed)
    run = (
        _read_in_place
        if not in_order and inbox.suits_reading_in_place()
        else _read_staged
    )
    return run(inbox, lambda stream_df: build_job(stream_df, output)).result()


def _read_in_place(
    inbox: IngestionLog, job_on: Callable[[DataFrame], StreamingJob]
) -> StreamingJob:
    feed, spark = inbox.feed, inbox.location.spark
    files = inbox.take_in_place() or feed.files()
    batch_bytes = max(
        1, sum(size for size, _ in files.values()) // feed.batch_count(files)
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(feed.schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )
    job = job_on(reader.parquet(feed.table.path))
    process_available_input(spark, job)
    return job


def _read_staged(
    inbox: IngestionLog, job_on: Callable[[DataFrame], StreamingJob]
) -> StreamingJob:
    """Start the stream once, then publish each staged batch to it by renaming the batch directory."""
    spark = inbox.location.spark
    input_glob = inbox.location / "batches" / "*" / "staged" / "due-*"
    job = job_on(
        spark.readStream.schema(inbox.feed.schema).parquet(
            input_glob.path, recursiveFileLookup=True
        )
    )
    late_data_marker = inbox.location / "_ROWS_DROPPED"
    with inbox.staged() as batch_dirs, _running_queries(
        spark, job, processingTime="0 seconds"
    ) as queries:
        for batch_id, batch_dir in batch_dirs.items():
            if batch_dir.exists():
                _wait_until_idle(queries, late_data_marker)
                batch_dir.move_to(batch_dir.parent / f"due-{batch_id}")
        _wait_until_idle(queries, late_data_marker)
    return job


def _wait_until_idle(queries: list[StreamingQuery], marker: Location) -> None:
    """Drain the queries. Spark drops late rows silently, so any drop writes ``marker`` to fail this and later runs."""
    for query in queries:
        query.processAllAvailable()
        if not query.isActive:
            raise query.exception() or InterruptedError(
                "The stream was stopped before it had read all its input"
            )
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if (
            any(op.numRowsDroppedByWatermark for op in state_operators)
            and not marker.exists()
        ):
            marker.write_text("")
    if marker.exists():
        raise LateInputError(
            f"Rows arrived behind the watermark (see {marker}); rebuild the output in a new folder"
        )


def process_available_input(spark: SparkSession, job: StreamingJob) -> None:
    """Start the job from its checkpoints, process all available input, and stop."""
    with _running_queries(spark, job, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


@contextmanager
def _running_queries(
    spark: SparkSession, job: StreamingJob, **trigger: object
) -> Iterator[list[StreamingQuery]]:
    queries = start(spark, job, **trigger)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def start(
    spark: SparkSession, job: StreamingJob, **trigger: object
) -> list[StreamingQuery]:
    """Start the job's writers with the given ``DataStreamWriter.trigger`` arguments; stop all if one fails to start."""
    defaults = dict(STREAM_SETTINGS)
    if is_local(spark):
        # Streams do not coalesce small partitions, and the default 200 state stores would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK, _temporary_defaults(
        spark, defaults
    ), ExitStack() as on_failure:
        queries = []
        for writer in job.writers:
            queries.append(writer.trigger(**trigger).start())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so a stream can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
