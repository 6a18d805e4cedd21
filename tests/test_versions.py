"""Tables that change in one step: stops, reruns, merges and a second application."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from solvency.session import table_path
from solvency.sources import versions as V


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table(spark, values):
    return spark.createDataFrame([(k, v, k % 3) for k, v in values.items()], "k long, v string, part int")


def test_a_job_stopped_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    first, second = {k: "old" for k in range(9)}, {k: "new" for k in range(4)}
    V.replace_table(table(spark, first), path, "part")
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(V, "_switch", stop)
        for write in (lambda: V.replace_table(table(spark, second), path, "part"),
                      lambda: V.merge_by_key(table(spark, second), path, ["k"], "part")):
            with pytest.raises(KeyboardInterrupt):
                write()
            assert rows(V.read_table_version(spark, path)) == rows(table(spark, first))
    # A switch that was cut off while being written counts for nothing either.
    (tmp_path / "t" / "_switches" / "0000000002").write_text('{"schema": "{')
    assert rows(V.read_table_version(spark, path)) == rows(table(spark, first))
    V.merge_by_key(table(spark, second), path, ["k"], "part")
    merged = rows(table(spark, first | second))
    assert rows(V.read_table_version(spark, path)) == merged
    V.merge_by_key(table(spark, second), path, ["k"], "part")
    assert rows(V.read_table_version(spark, path)) == merged


def test_a_merge_writes_only_what_it_touches(spark, tmp_path):
    path = str(tmp_path / "t")
    before = V.replace_table(table(spark, {k: "old" for k in range(9)}), path, "part")
    V.merge_by_key(table(spark, {3: "new", 30: "added"}), path, ["k"], "part")
    files = {f.split("part=")[1][0]: f.split("version=")[1][:9] for f in V.read_table_version(spark, path).inputFiles()}
    assert files["1"] == files["2"] != files["0"]
    assert [f.rsplit("/", 1)[1] for f in V.unused_folders(spark, path)] == ["part=0"]
    assert {r.v for r in before.collect()} == {"old"}  # Readers of the earlier state keep it.


def test_a_merge_never_undoes_another_job(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    V.replace_table(table(spark, {1: "a"}), path, "part")
    write = V._write

    def interleaved(*args):
        monkeypatch.setattr(V, "_write", write)
        V.merge_by_key(table(spark, {2: "other"}), path, ["k"], "part")
        return write(*args)

    monkeypatch.setattr(V, "_write", interleaved)
    with pytest.raises(V.TableChangedError):
        V.merge_by_key(table(spark, {3: "mine"}), path, ["k"], "part")
    assert {r.v for r in V.read_table_version(spark, path).collect()} == {"a", "other"}


def test_empty_and_missing_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        V.read_table_version(spark, str(tmp_path / "none"))
    for partition in (None, "part"):
        path = str(tmp_path / f"empty-{partition}")
        assert V.replace_table(table(spark, {1: "a"}).limit(0), path, partition).columns == ["k", "v", "part"]
        assert V.read_table_version(spark, path).count() == 0
    V.merge_by_key(table(spark, {1: "a"}), path, ["k"], "part")
    assert V.read_table_version(spark, path).count() == 1


SECOND = """
import json, sys
from solvency.session import build_session, table_path
from solvency.sources.versions import read_table_version, replace_table
spark = build_session("local[1]", partitions=1, driver_memory="1g")
spark.sparkContext.setCheckpointDir(sys.argv[1])
path = table_path(spark, "numbers")
before = read_table_version(spark, path).count()
replace_table(spark.range(5), path)
print(json.dumps([path, before]))
"""


def test_a_second_application_replaces_the_first_ones_table(spark):
    path = table_path(spark, "numbers")
    V.replace_table(spark.range(3), path)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:").rpartition("/")[0]
    root = os.path.dirname(os.path.dirname(os.path.abspath(V.__file__)))
    done = subprocess.run([sys.executable, "-c", SECOND, folder], capture_output=True, text=True, check=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.path.dirname(root)})
    assert json.loads(done.stdout.splitlines()[-1]) == [path, 3]
    assert V.read_table_version(spark, path).count() == 5
