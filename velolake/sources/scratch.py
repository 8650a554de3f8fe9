"""Intermediate results, kept as Parquet in the shared folder that `spark.checkpoint.dir` names.

A written result outlives the executors that computed it, cuts the lineage, can be read column by
column, and has a measured size from which later joins decide whether to broadcast it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from velolake.session import session_options
from velolake.sources.files import TempFolder

_SCOPE: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="velolake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_temp_folder(spark: SparkSession) -> TempFolder:
    """Return a unique temporary directory under the checkpoint directory."""
    return TempFolder(spark, get_checkpoint_folder(spark))


def allocate_scratch_path(spark: SparkSession) -> str:
    """Return a new path under the checkpoint directory, with the same lifetime as a materialized result."""
    return _allocate_scratch_path(spark, _SCOPE.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Write to Parquet and read back. The files last until the enclosing `scratch_scope` or the application exits."""
    return _materialize_to_parquet(rows, _SCOPE.get())


def materialized[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its output and then clean up its intermediate results."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _SCOPE.get()
        with scratch_scope():
            return _materialize_to_parquet(operator(*args, **kwargs), outer_scope)

    return wrapper


def _allocate_scratch_path(spark: SparkSession, scope: list[TempFolder] | None) -> str:
    folder = create_temp_folder(spark)
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return f"{folder.location}/content"


def _materialize_to_parquet(
    rows: DataFrame, scope: list[TempFolder] | None
) -> DataFrame:
    path = _allocate_scratch_path(rows.sparkSession, scope)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized in the block on exit, so long-running jobs do not accumulate scratch files."""
    folders: list[TempFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    # Without this option, AQE cannot coalesce the small shuffle partitions of a cached plan.
    with session_options(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
