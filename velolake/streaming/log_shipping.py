"""Ship container logs to a searchable table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from velolake.operators import collector_logs
from velolake.plans import state
from velolake.sources.logs import filter_project_lines
from velolake.sources.scratch import cached
from velolake.sources.warehouse import Warehouse
from velolake.streaming.runner import replay, start_loading


def start_log_events(
    log_lines: DataFrame, output: str, every_s: float | None = None
) -> StreamingQuery:
    """Append each of the project's log lines to `log_events` exactly once, even with duplicate or late delivery.

    The job is stateless. Duplicates share a timestamp, so each batch is deduplicated against stored rows near its times.
    """
    key_columns = list(collector_logs.LINE_KEY)

    def process_batch(warehouse: Warehouse, batch: DataFrame, receipt: str) -> None:
        with cached(collector_logs.events(batch.dropDuplicates(key_columns))) as events:
            existing = state.read_overlapping_ranges(warehouse, "log_events", events)
            existing = existing.filter(
                col("line_no") >= events.selectExpr("min(line_no)").scalar()
            )
            warehouse.commit(
                append={"log_events": events.join(existing, key_columns, "left_anti")},
                receipt=receipt,
            )

    return start_loading(
        filter_project_lines(log_lines), output, "log_events", process_batch, every_s
    )


def stream_log_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the project's log lines as a stream and return their searchable fields."""
    warehouse = replay(
        Warehouse(spark, data_dir), {"log_lines": "line_no"}, start_log_events, output
    )
    return warehouse.read("log_events").drop("content")
