"""Helpers to stream files from an inbox directory, start streaming jobs, and replay stored tables through them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velolake.plans.compaction import CompactionError, compact
from velolake.session import run_concurrently, session_options
from velolake.sources.catalog import TABLES
from velolake.sources.files import Files, TempFolder
from velolake.sources.scratch import create_temp_folder, scratch_scope
from velolake.sources.warehouse import WRITE_OPTIONS, Warehouse

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 50_000
_REPLAY_PREFIX = "replay-through-"


def read_inbox(
    spark: SparkSession,
    inbox: str,
    table: str,
    max_files: int | None = None,
    file_format: str = "parquet",
    archive: str | None = None,
) -> DataFrame:
    """Read a table's files from `inbox` as a stream, oldest first and at most `max_files` per micro-batch.

    Every trigger lists the entire inbox. To keep listing fast, set `archive` to a directory on the same file system.
    Spark moves each file there, preserving its full path, once its batch is committed and can no longer be retried.
    With archiving enabled, no other job may read the inbox. Directories are not moved, so avoid creating one per
    file. If a crash prevents a file from being archived, it stays in the inbox but is not reprocessed.
    """
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files}
    if archive:
        files = Files(spark, inbox)
        if f"{files.absolute(archive)}/".startswith(f"{files.absolute(inbox)}/"):
            raise ValueError(
                "The archive must lie outside the inbox, or its files would land again."
            )
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    reader = spark.readStream.format(file_format).schema(TABLES[table].ddl)
    return reader.options(
        **{name: value for name, value in options.items() if value}
    ).load(inbox)


def get_checkpoint_path(output_path: str, job_name: str) -> str:
    return f"{output_path}/_checkpoints/{job_name}"


def start_loading(
    stream_df: DataFrame,
    output_path: str,
    job_name: str,
    load_fn: Callable[[Warehouse, DataFrame, str], None],
    every_s: float | None,
    mode: str = "append",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `load_fn` on each micro-batch and checkpoints under `output_path`.

    `load_fn` also receives a receipt, a commit marker unique to the batch. Spark retries a batch after a failure,
    so `load_fn` must either commit the receipt along with its tables or be idempotent.

    The job must be the only writer to its tables while it runs, which lets it compact them every `compact_every`
    batches, counted across restarts. Compaction blocks the next batch. If it fails validation, the error is logged
    and the query continues.
    """
    if compact_every is not None and compact_every < 1:
        raise ValueError("compact_every must be positive")
    warehouse = Warehouse.for_writing(stream_df.sparkSession, output_path)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch IDs are unique within a query ID.
        receipt = f"{job_name}-{stream_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        if warehouse.has_receipt(receipt):
            # The batch is already committed to the tables, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            load_fn(warehouse, batch_df, receipt)
        if compact_every and (batch_id + 1) % compact_every == 0:
            try:
                compact(warehouse.spark, warehouse.root)
            except CompactionError:
                log.exception("Compaction replaced nothing; loading goes on")

    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(load_batch)
        .trigger(**trigger)
    )
    with session_options(stream_df.sparkSession, WRITE_OPTIONS):
        return writer.option(
            "checkpointLocation", get_checkpoint_path(output_path, job_name)
        ).start()


def replay(
    source: Warehouse,
    order_columns: Mapping[str, str],
    start_job: Callable[..., StreamingQuery],
    output_path: str | None = None,
    columns: Sequence[str] = ("*",),
    num_ranges: int = 3,
) -> Warehouse:
    """Replay stored tables through a streaming job and return the output warehouse.

    Each table is projected to `columns` and split into ranges of its column in `order_columns`. The ranges are moved
    to `<output_path>/_inbox/<table>` one at a time, resuming the job for each. This backfills a new job, which can
    then continue with live files. Rerunning with the same output finishes processing the files already in the inbox
    and adds only the rows above the high-water mark.
    """
    spark = source.spark
    output_path = output_path or create_temp_folder(spark).location
    if Warehouse(spark, output_path).root == source.root:
        raise ValueError(
            "A replay needs an output of its own; in its data folder it would meet its own rows."
        )
    inboxes = {table: f"{output_path}/_inbox/{table}" for table in order_columns}
    staged_ranges = (
        _write_ranges(
            source.read(table).select(*columns),
            order_column,
            num_ranges,
            inboxes[table],
        ).items()
        for table, order_column in order_columns.items()
    )
    for range_group in list(zip_longest(*staged_ranges)) or [()]:
        for destination, staging_folder in filter(None, range_group):
            staging_folder.hand_over(destination)
        start_job(
            *(read_inbox(spark, inbox, table) for table, inbox in inboxes.items()),
            output_path,
        ).awaitTermination()
    return Warehouse(spark, output_path)


def _write_ranges(
    df: DataFrame, order: str, num_ranges: int, inbox: str
) -> dict[str, TempFolder]:
    """Stage rows not yet in the inbox as equal-width ranges of the `order` column.

    Return the staging folders in range order, keyed by destination path.
    """
    spark = df.sparkSession
    names = Files(spark, inbox).names(inbox)
    if replayed_ends := [
        int(name.removeprefix(_REPLAY_PREFIX))
        for name in names
        if name.startswith(_REPLAY_PREFIX)
    ]:
        df, num_ranges = df.filter(f"{order} > {max(replayed_ends)}"), max(
            num_ranges - len(replayed_ends), 1
        )
    low, high, row_count = df.selectExpr(
        f"coalesce(min({order}), -1)", f"coalesce(max({order}), -1)", "count(*)"
    ).first()
    if replayed_ends and not row_count:
        return {}
    boundaries = sorted(
        {low + (high + 1 - low) * i // num_ranges for i in range(num_ranges + 1)}
    )
    rows_per_file = max(
        row_count // (num_ranges * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )

    def write_range(start: int, end: int) -> TempFolder:
        folder = TempFolder(spark, inbox.rpartition("/")[0])
        range_df = df.filter(f"{order} BETWEEN {start} AND {end}")
        range_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.location
        )
        return folder

    ranges = ((start, next_start - 1) for start, next_start in pairwise(boundaries))
    return run_concurrently(
        spark,
        {
            f"{inbox}/{_REPLAY_PREFIX}{end}": partial(write_range, start, end)
            for start, end in ranges
        },
    )
