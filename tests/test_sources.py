"""Tests for CSV I/O, rig exports, table storage and scratch directories."""

import csv
import gzip
import io
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from statecourse.sources import scratch
from statecourse.sources.change_log import ChangeLog
from statecourse.sources.csv_files import read_csv, write_csv
from statecourse.sources.folders import Folder
from statecourse.sources.store import Store
from tests.builders import table, collect_sorted_tuples
from tests.compare import assert_same_rows

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        'say "hi", twice',
        " padded ",
        "",
        None,
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "水槽",
        "#",
        '"',
        " ",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1, 1, 1), None]
    rows = [
        (text, i, numbers[i % 5], timestamps[i % 3], text)
        for i, text in enumerate(texts)
    ]
    original = table(
        spark, rows, "a string, i bigint, x double, t timestamp_ntz, z string"
    )
    write_csv(original, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), original.schema)
    ) == collect_sorted_tuples(original)


@FAST_HYPOTHESIS_SETTINGS
@given(
    pairs=st.lists(
        st.tuples(*[st.text('",\\ \t\n\r#aé\0', max_size=5)] * 2),
        min_size=50,
        max_size=100,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    original = table(spark, pairs, "a string, b string")
    output_dir = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(original, output_dir)
    assert_same_rows(read_csv(spark, output_dir, original.schema), original)


def test_write_csv_includes_header_and_writes_null_as_na(spark, tmp_path):
    original = table(
        spark, [(None, 'a"b', "NA")], "x double, y string, z string"
    ).coalesce(1)
    write_csv(original, str(tmp_path / "out"))
    assert next((tmp_path / "out").glob("*.csv")).read_text() == 'x,y,z\nNA,"a""b",NA\n'
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), original.schema)
    ) == [(None, 'a"b', None)]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_infers_schema_from_all_rows(spark, tmp_path, line_breaks):
    path = tmp_path / "in.csv"
    path.write_bytes(
        b"time,track.id,dist\r\n2024-03-10 02:30:00,1,NA\r\n2024-08-11 01:02:03,2,0.5\r\n"
    )
    loaded = read_csv(spark, str(path), line_breaks=line_breaks)
    assert loaded.dtypes == [
        ("time", "timestamp_ntz"),
        ("track.id", "bigint"),
        ("dist", "double"),
    ]
    assert collect_sorted_tuples(loaded)[0] == (datetime(2024, 3, 10, 2, 30), 1, None)


DAY_1, DAY_2 = date(2024, 8, 1), date(2024, 8, 2)
DATED_SCHEMA = "x int, d date"


@pytest.fixture
def store(spark, tmp_path):
    populated_store = Store(spark, str(tmp_path / "a store"), ["d"])
    populated_store.replace(
        table(spark, [(1, DAY_1), (2, DAY_2), (3, None)], DATED_SCHEMA)
    )
    return populated_store


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, store):
    files_before = set(Path(store.path).rglob("*.parquet"))
    store.replace(
        table(spark, [(4, None)], DATED_SCHEMA), [(None,), (DAY_2,)], tag="second"
    )
    assert collect_sorted_tuples(store.read()) == [(1, DAY_1), (4, None)]
    assert collect_sorted_tuples(store.read([(DAY_2,)])) == []
    assert (store.latest().version, store.latest().tag) == (2, "second")
    assert files_before < set(Path(store.path).rglob("*.parquet"))
    assert len(store.superseded_folders()) == 2


def test_failed_write_leaves_store_unchanged(spark, store):
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("stop")).otherwise(1).alias("x")
    )
    with pytest.raises(Exception, match="stop"):
        store.replace(failing_df.withColumn("d", lit(DAY_1)))
    with pytest.raises(ValueError, match="outside"):
        store.replace(table(spark, [(5, DAY_2)], DATED_SCHEMA), [(DAY_1,)])
    store.append(table(spark, [(6, DAY_2)], DATED_SCHEMA))
    assert [row[0] for row in collect_sorted_tuples(store.read())] == [1, 2, 3, 6]


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    for x in range(10, 15):
        store.append(table(spark, [(x, None)], DATED_SCHEMA), tag=str(x))
    rows = collect_sorted_tuples(store.read())
    untouched_files = store.read([(DAY_1,)]).inputFiles()
    store.compact(max_folders=3)
    reopened = Store(spark, store.path, ["d"])
    assert (
        reopened.latest().version,
        reopened.latest().tag,
        len(reopened.latest().folders),
    ) == (7, "14", 3)
    assert (
        collect_sorted_tuples(reopened.read()),
        reopened.read([(DAY_1,)]).inputFiles(),
    ) == (rows, untouched_files)


def test_merge_reads_only_affected_partitions(spark, store):
    def sum_by_date(existing_df, updates_df):
        assert collect_sorted_tuples(existing_df) == [(2, DAY_2)]
        return (
            existing_df.union(updates_df)
            .groupBy("d")
            .agg(F.sum("x").cast("int").alias("x"))
            .select("x", "d")
        )

    store.merge(table(spark, [(10, DAY_2)], DATED_SCHEMA), sum_by_date)
    assert collect_sorted_tuples(store.read()) == [(1, DAY_1), (3, None), (12, DAY_2)]


def test_store_read_raises_before_first_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "nothing")).read()


def test_store_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, str(tmp_path / "run[1]"))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def make_session_stub(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    scratch_path = scratch.new_scratch_path(
        make_session_stub("yarn", "hdfs:///shared/"), "job"
    )
    assert scratch_path.startswith("hdfs:///shared/job-")


def test_checkpoint_dir_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(make_session_stub("yarn", None))
    assert Path(
        scratch.get_checkpoint_dir(make_session_stub("local[2]", None))
    ).is_dir()


def test_change_log_writes_batch_as_single_append(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), lambda df: df)
    log.add(table(spark, [(1,)], "k int"), tag="batch 1")
    (folder,) = log.store.current_folders()
    assert (Path(folder).parent, log.store.read().columns, log.store.latest().tag) == (
        tmp_path,
        ["k"],
        "batch 1",
    )


def test_change_log_compacts_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("statecourse.sources.change_log.MAX_WRITES", 2)
    log = ChangeLog(
        spark, str(tmp_path), lambda df: df.groupBy("k").sum("n").toDF("k", "n"), ["k"]
    )
    log.add(table(spark, [(0, 1), (1, 1)], "k int, n bigint"))
    untouched_files = log.store.read([(1,)]).inputFiles()
    for _ in range(2):
        log.add(table(spark, [(0, 1)], "k int, n bigint"))
    assert (
        collect_sorted_tuples(log.store.read()),
        log.store.read([(1,)]).inputFiles(),
    ) == ([(0, 3), (1, 1)], untouched_files)


def test_change_log_compacts_batches_into_single_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("statecourse.sources.change_log.MAX_WRITES", 2)
    log = ChangeLog(
        spark, str(tmp_path), lambda df: df.groupBy("k").sum("n").toDF("k", "n")
    )
    for batch_id in (1, 2, 3, 3, 4, 5):
        log.add(
            table(spark, [(0, 1), (batch_id, 1)], "k int, n bigint"),
            tag=f"batch {batch_id}",
        )
    assert collect_sorted_tuples(log.read()) == [
        (0, 5),
        *((batch_id, 1) for batch_id in range(1, 6)),
    ]
    (folder,) = log.store.current_folders()
    assert collect_sorted_tuples(spark.read.parquet(folder)) == collect_sorted_tuples(
        log.read()
    )
