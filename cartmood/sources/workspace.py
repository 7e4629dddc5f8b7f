"""Shared cluster storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import io
import logging
import tempfile
import zipfile
from importlib import resources
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cartmood.sources import storage

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may only be left unconfigured in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cartmood-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, *names: str
) -> str:
    """Return a path under ``output_dir``, or under a unique shared folder if it is not set."""
    if not output_dir:
        output_dir = storage.join(
            get_shared_folder(spark), "cartmood", f"output-{uuid4().hex}"
        )
        log.info("no output folder was chosen, so results go to %s", output_dir)
    return storage.join(output_dir, *names)


def create_shared_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return storage.create_temp_folder(
        spark, storage.join(get_shared_folder(spark), "cartmood")
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to a temporary Parquet table and read it back, to avoid recomputation.

    Unlike caching, this survives executor loss, needs no unpersist, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = create_shared_temp_folder(spark)
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def checkpoint_preserving_layout(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows, preserving partitioning and the order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("cartmood", resources.files("cartmood"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = storage.join(create_shared_temp_folder(spark), f"cartmood-{uuid4().hex}.zip")
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
