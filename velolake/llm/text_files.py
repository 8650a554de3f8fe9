"""Cache texts in shared scratch storage for operators that read them multiple times.

A join would shuffle all texts on every pass. Instead, only the small metadata rows are shuffled: they are grouped
by the `file` they refer to, and the task that receives a group opens that file.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from velolake.llm.batches import Batches, map_batches, map_groups, chunk_text_batches
from velolake.llm.task_files import as_uri, create_file, open_file
from velolake.sources.scratch import materialize, allocate_scratch_path

_TARGET_FILE_BYTES = 16 << 20
_FILES_PER_TASK = 1 << 20


class TextFiles:
    """Rows with a non-null `text` column, stored as compressed Arrow files small enough to fit in task memory.

    `listing` holds the id of each `file`. It only includes files from task attempts that Spark committed.
    """

    def __init__(self, rows: DataFrame) -> None:
        folder = self._folder = as_uri(
            rows.sparkSession, allocate_scratch_path(rows.sparkSession)
        )
        self.listing = materialize(
            map_batches(rows, lambda batches: _write(batches, folder), "file long")
        )
        self._count = self.listing.count()

    def visit(
        self,
        metadata_df: DataFrame,
        func: Callable[[pa.RecordBatch, Batches], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        """Call `func` with the stored rows and the metadata rows of each `file` in `metadata_df`.

        The result has a `file` column followed by the columns in `schema`.
        """
        folder = self._folder

        def process_file(file_id: int, metadata_batches: Batches) -> Iterator[list]:
            with open_file(f"{folder}/data/{file_id}.arrow") as source:
                rows = pa.ipc.open_stream(source).read_next_batch()
            for columns in func(rows, metadata_batches):
                yield [pa.repeat(file_id, len(columns[0])), *columns]

        # The metadata is small, but each file is a full task's work, so the file count sets the partition count.
        return map_groups(
            metadata_df.repartition(max(self._count, 1), "file"),
            "file",
            process_file,
            f"file long, {schema}",
        )


def _write(batches: Batches, folder: str) -> Iterator[list]:
    total_bytes = 0

    def assign_file_id(chunk: pa.RecordBatch) -> int:
        nonlocal total_bytes
        total_bytes += chunk.nbytes
        return (
            TaskContext.get().taskAttemptId() * _FILES_PER_TASK
            + total_bytes // _TARGET_FILE_BYTES
        )

    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for file_id, chunks in groupby(chunk_text_batches(batches), assign_file_id):
        rows = pa.concat_batches(list(chunks))
        with create_file(folder, f"{file_id}.arrow") as sink, pa.ipc.new_stream(
            sink, rows.schema, options=options
        ) as writer:
            writer.write_batch(rows)
        yield [[file_id]]
