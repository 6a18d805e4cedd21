"""Shared pieces of the streaming jobs: sources, folders and the runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from solvency.session import run_path


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                file_glob: str | None = None, max_files: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files landing in ``source_dir``, a few files per micro-batch
    when ``max_files`` is given.

    With ``file_glob``, only entries of that name are read: files, or folders of
    files, as a table can be stored either way."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # In braces a plain name is a pattern too: Spark takes a single file only by a pattern.
    return reader.load(f"{source_dir.rstrip('/')}/{{{file_glob}}}" if file_glob else source_dir)


def job_paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    """Output table and checkpoint folders.  Given ones continue an earlier
    run (restarts resume from the checkpoint); missing ones are fresh folders
    under the shared folder, so each such call is a new job."""
    if output and not checkpoint:
        raise ValueError("a given output table needs its checkpoint folder too")
    base = run_path(spark, name)
    return output or f"{base}/table", checkpoint or f"{base}/checkpoint"


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, mode: str = "update", name: str | None = None):
    """Process everything available now, batch by batch, then stop."""
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q
