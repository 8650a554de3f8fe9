"""Spark session setup for running this library on Python workers."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

import velolake
from velolake.sources.scratch import create_temp_folder

_PREPARED_CONTEXTS = WeakSet()
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and set a small Arrow batch size for text, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the library sources to shared storage and register them with `addPyFile`, once per SparkContext."""
    package_dir = Path(velolake.__file__).parent
    # If the package is not a directory, it was submitted as an archive and the workers already have it.
    if spark.sparkContext in _PREPARED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    folder = create_temp_folder(spark)
    path = folder.absolute(f"{folder.location}/velolake-sources.zip")
    folder.create(path, buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)
