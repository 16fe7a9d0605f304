"""Start streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from smeltlake.maintenance.compaction import compact
from smeltlake.storage.scratch import scratch_scope
from smeltlake.storage.table import APPEND, Batch, LogTable, Table

COMMITS_PER_BATCH = 100
BATCHES_PER_COMPACTION = 100
POLL_SECONDS = 1

BatchJob = Callable[[DataFrame, Batch], None]


def start(
    stream: DataFrame,
    target: Table,
    job: BatchJob | None = None,
    every: str | None = None,
    side_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Run a job on every micro-batch of a stream; by default it appends the rows to the target.

    The checkpoint is stored with the target, so a restart resumes and a table reset starts over. Spark may
    replay the last batch after a failure; writes are idempotent because tables skip committed batches.

    Args:
        every: A trigger interval such as `30 seconds` to run continuously. If omitted, the query
            stops after processing the data available at startup.
        side_tables: The other tables that the job writes. Every batch adds small files, so these
            tables and the target are compacted periodically.
    """
    writer_id = f"stream-{target.commit().reset_version}"
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            (job or target.append)(
                _with_arrival_no(batch_df, batch_id), Batch(writer_id, batch_id)
            )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in filter(Table.exists, (target, *side_tables)):
                compact(table)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", target.folder / f"checkpoints/{writer_id}")
        .trigger(**trigger)
        .start()
    )


def _with_arrival_no(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Fill null `arrival_no` values with IDs that increase in file order. A streaming DataFrame can't generate these.

    Each task numbers its rows in read order, and the splits of a large file are assigned to tasks in
    order. The batch ID occupies the high bits to break ties between files with the same ingestion time.
    """
    if "arrival_no" not in batch_df.columns:
        return batch_df
    position = monotonically_increasing_id() + ((batch_id % 4096) << 51)
    return batch_df.withColumn("arrival_no", coalesce("arrival_no", position))


def start_stateful(
    stream: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Append the output of a stateful stream to the target.

    Spark commits a batch's state while computing its rows, so a replayed batch is fully
    evaluated even if it is already committed to the target.
    """

    def append_or_discard(batch_df: DataFrame, batch: Batch) -> None:
        if target.commit().includes(batch):
            batch_df.write.format("noop").mode("append").save()
        else:
            target.append(batch_df, batch)

    return start(stream, target, append_or_discard, every)


def start_table_stream(
    source: LogTable,
    target: Table,
    job: BatchJob,
    every: str | None = None,
    side_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Run a job on the rows appended to the source table.

    The stream reads the table's commit log rather than its data files, so it never sees an
    uncommitted write and never lists the whole table.
    """

    def process_commits(commits: DataFrame, batch: Batch) -> None:
        appended_dirs = [
            commit.written for commit in commits.collect() if commit.action == APPEND
        ]
        if appended_dirs and source.exists():
            job(source.appended_in(appended_dirs), batch)

    return start(
        source.commit_stream(COMMITS_PER_BATCH),
        target,
        process_commits,
        every,
        side_tables=side_tables,
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
