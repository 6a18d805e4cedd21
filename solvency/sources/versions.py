"""Tables that change in one step, or not at all.

A job that overwrites a table in place destroys it when it stops half-way.
Here every write makes a new folder, and one small file then switches readers to
it.  A job stopped before the switch leaves the table as it was, and its rerun
writes everything again.

Under a table's folder lie:

* ``version=<id>/``: data files, never changed once written;
* ``_switches/<number>``: which folders make up the table; the highest number counts.

A merge writes only the partitions that it touches; the others stay in their
earlier folders.  Readers that hold an earlier state keep it.  Nothing is deleted:
``unused_folders`` lists what a clean-up may remove once no job reads it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SWITCHES = "_switches"


class State(NamedTuple):
    """What a table consists of: its schema, and the version that holds each partition."""
    schema: str
    versions: dict[str, str]


class TableChangedError(RuntimeError):
    """Another job switched the table between this job's read and its own switch."""


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def _read_state(spark: SparkSession, path: str) -> tuple[int, State | None]:
    """The highest switch number in use, and the state of the last complete switch."""
    numbers = sorted((int(n) for n in _names(spark, f"{path}/{SWITCHES}") if n.isdigit()), reverse=True)
    for number in numbers:
        fs, file = _file_system(spark, f"{path}/{SWITCHES}/{number:010d}")
        stream = fs.open(file)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        try:
            return numbers[0], State(**json.loads(text))
        except ValueError:
            continue  # Its job stopped while writing it.
    return (numbers[0] if numbers else 0), None


def _switch(spark: SparkSession, path: str, number: int, state: State) -> None:
    fs, file = _file_system(spark, f"{path}/{SWITCHES}/{number:010d}")
    if fs.exists(file):
        raise TableChangedError(f"{path} was changed by another job; run this one again")
    out = fs.create(file, False)
    out.write(bytearray(json.dumps(state._asdict()).encode()))
    out.close()


def _write(df: DataFrame, path: str, partition: str | None) -> dict[str, str]:
    """Writes a new version; returns it for each of its partitions."""
    version = uuid.uuid4().hex
    folder = f"{path}/version=v{version}"
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.parquet(folder)
    if not partition:
        return {"": f"v{version}"}
    return {name: f"v{version}" for name in _names(df.sparkSession, folder) if "=" in name}


def has_table(spark: SparkSession, path: str) -> bool:
    return _read_state(spark, path)[1] is not None


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as it stands now; later writes don't change the result."""
    return _load(spark, path, _read_state(spark, path)[1])


def _load(spark: SparkSession, path: str, state: State | None) -> DataFrame:
    if state is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    schema = T.StructType.fromJson(json.loads(state.schema))
    if not state.versions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/version={version}/{part}".rstrip("/") for part, version in sorted(state.versions.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Writes ``df`` as the whole table, in folders by ``partition`` if given, and returns it re-read."""
    spark = df.sparkSession
    versions = _write(df, path, partition)
    state = State(df.schema.json(), versions)
    _switch(spark, path, _read_state(spark, path)[0] + 1, state)
    return _load(spark, path, state)


def merge_rows(fresh: DataFrame, gone: DataFrame, on: Sequence[str], path: str, partition: str) -> None:
    """Replaces all rows whose ``on`` columns occur in ``gone`` by the rows of ``fresh``.

    ``partition`` must depend on the columns ``on`` alone, and every key in ``gone``
    that the table holds needs a row in ``fresh``.  Only partitions with fresh rows are
    written.  The same merge run twice changes nothing.  ``fresh`` is read more than once.
    """
    spark = fresh.sparkSession
    number, state = _read_state(spark, path)
    touched = [r[0] for r in fresh.select(partition).distinct().collect()]
    if not touched:
        return
    merged = fresh
    if state is not None:
        old = _load(spark, path, state).where(F.col(partition).isin(touched))
        merged = old.join(gone.select(*on), list(on), "left_anti").select(*old.columns).unionByName(fresh.select(*old.columns))
    _put(merged, path, partition, number, state)


def _put(df: DataFrame, path: str, partition: str, number: int, state: State | None) -> None:
    versions = (state.versions if state else {}) | _write(df, path, partition)
    _switch(df.sparkSession, path, number + 1, State(state.schema if state else df.schema.json(), versions))


def put_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replaces whole partitions, those that ``df`` has rows for, and leaves the others.

    Nothing stored is read or rewritten, so the cost follows ``df`` alone.  ``df`` needs
    the table's columns in the table's order.
    """
    _put(df, path, partition, *_read_state(df.sparkSession, path))


def merge_by_key(updates: DataFrame, path: str, keys: Sequence[str], partition: str) -> None:
    """Updates or inserts one row for each key."""
    merge_rows(updates, updates, keys, path, partition)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions that no longer hold a part of the table."""
    _, state = _read_state(spark, path)
    used = {f"{path}/version={version}/{part}".rstrip("/") for part, version in (state.versions if state else {}).items()}
    found = []
    for name in _names(spark, path):
        if name.startswith("version="):
            parts = [n for n in _names(spark, f"{path}/{name}") if "=" in n] or [""]
            found += [f"{path}/{name}/{part}".rstrip("/") for part in parts]
    return sorted(set(found) - used)
