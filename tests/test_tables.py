"""Tests for stored tables, journals and scratch directories. JDBC tests use embedded Derby."""

import os
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.by_hand import DAY, HOUR
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    make_df,
    get_output_row_counts,
    count_rows_on_disk,
    make_timestamp,
)
from viewrank import schemas
from viewrank.operators.merges import upsert_by_key
from viewrank.session import overridden
from viewrank.sources import parquet_table
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.layouts import TOTALS, WINDOW_COUNTS, Partitioning
from viewrank.sources.parquet import read_files
from viewrank.sources.parquet_table import MAX_LAYERS, ParquetTable
from viewrank.sources.scratch import materialize, scratch_scope
from viewrank.sources.tables import open_table, read_table


def make_database_location() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#counts"


@pytest.fixture(params=["parquet", "database"])
def location(request, at) -> str:
    return at("table") if request.param == "parquet" else make_database_location()


def totals(spark, **counts):
    return make_df(spark, list(counts.items()), schemas.TOTALS)


def to_hourly_rows(*rows):
    return [(start, start + HOUR, video_id, count) for start, video_id, count in rows]


def test_read_fails_until_table_is_created(spark, location):
    with pytest.raises(FileNotFoundError, match="no table"):
        read_table(spark, location, TOTALS)
    open_table(spark, location, TOTALS)
    assert_rows_equal(read_table(spark, location, TOTALS), [])


def test_upsert_updates_and_inserts_idempotently(spark, location):
    table = open_table(spark, location, TOTALS)
    table.overwrite(totals(spark, a=2, b=1))
    for _ in range(2):
        table.upsert(totals(spark, a=5, c=1))
        assert_rows_equal(table.read(), [("a", 5), ("b", 1), ("c", 1)])


def test_add_applies_each_change_once_across_runs(spark, location):
    open_table(spark, location, TOTALS).overwrite(totals(spark, a=2, b=1, unknown=None))
    for change in [
        Change("one", 0),
        Change("one", 0),
        Change("one", 1),
        Change("one", 0),
    ]:
        open_table(spark, location, TOTALS).add(
            totals(spark, a=5, c=-1, unknown=1), change
        )
    open_table(spark, location, TOTALS).add(totals(spark, b=2**40), Change("other", 0))
    expected = [("a", 12), ("b", 2**40 + 1), ("c", -2), ("unknown", None)]
    assert_rows_equal(read_table(spark, location, TOTALS), expected)


def test_overwrite_replaces_all_rows_and_preserves_timestamps(spark, location):
    table = open_table(spark, location, WINDOW_COUNTS)
    table.overwrite(
        make_df(
            spark,
            to_hourly_rows((make_timestamp("05:00"), "a", 1)),
            schemas.WINDOW_COUNTS,
        )
    )
    dst_gap_rows = to_hourly_rows(
        (make_timestamp("02:30:00.000001", "2025-03-09"), "é", 2)
    )
    table.overwrite(make_df(spark, dst_gap_rows, schemas.WINDOW_COUNTS))
    assert_rows_equal(table.read(), dst_gap_rows)
    table.overwrite(make_df(spark, [], schemas.WINDOW_COUNTS))
    assert table.exists()
    assert_rows_equal(table.read(), [])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, location):
    table = open_table(spark, location, TOTALS)
    table.overwrite(totals(spark, a=2))
    failing_df = (
        totals(spark, a=1)
        .repartition(2)
        .withColumn("views_count", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    with pytest.raises(Exception, match="lost"):
        table.add(failing_df, Change("feed"))
    assert_rows_equal(table.read(), [("a", 2)])
    table.add(totals(spark, a=1), Change("feed"))
    assert_rows_equal(table.read(), [("a", 3)])


@pytest.mark.parametrize("layout", [TOTALS, WINDOW_COUNTS], ids=["by video", "by time"])
def test_partitioned_jdbc_read_returns_all_rows(spark, layout):
    counts = to_hourly_rows(
        *(
            (make_timestamp("00:00") + n % 50 * HOUR, f"it's {n}", n)
            for n in range(3500)
        )
    )
    rows = [row[-len(layout.types) :] for row in counts]
    table = open_table(spark, make_database_location(), layout)
    table.overwrite(make_df(spark, rows, layout.schema))
    assert table.read().rdd.getNumPartitions() == 4
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize(("partitioning", "apart"), [("day", DAY), ("hour", HOUR)])
def test_upserts_and_filtered_reads_touch_only_matching_partitions(
    spark, at, partitioning, apart
):
    earlier_row, later_row = to_hourly_rows(
        (make_timestamp("05:00"), "a", 1), (make_timestamp("05:00") + apart, "a", 1)
    )
    layout = replace(WINDOW_COUNTS, partitioning=Partitioning(partitioning))
    ParquetTable(spark, at("t"), layout).overwrite(
        make_df(spark, [earlier_row, later_row], layout.schema)
    )

    table = ParquetTable(spark, at("t"), WINDOW_COUNTS)
    snapshot_df = table.read()
    update_df = make_df(spark, [(*later_row[:3], 9)], layout.schema)
    table.upsert(update_df)
    assert count_rows_on_disk(at("t")) == 3
    assert_rows_equal(snapshot_df, [earlier_row, later_row])
    range_df = table.read_between(*earlier_row[:2])
    matching_df = table.read_matching(update_df[["start_time"]])
    assert_rows_equal(range_df, [earlier_row])
    assert_rows_equal(matching_df, [(*later_row[:3], 9)])
    assert (len(range_df.inputFiles()), len(matching_df.inputFiles())) == (1, 2)

    table.replace_partitions(make_df(spark, [earlier_row], layout.schema))
    (superseded_dir,) = (path for path in table.leftovers() if "/_data/" in path)
    assert any(superseded_dir in file for file in snapshot_df.inputFiles())
    assert not any(superseded_dir in file for file in table.read().inputFiles())


@pytest.mark.parametrize(
    ("write", "expected"), [(ParquetTable.add, 197), (ParquetTable.upsert, 19)]
)
def test_small_batches_are_compacted_without_rewriting_large_base(
    spark, at, write, expected
):
    table = ParquetTable(spark, at("t"), TOTALS)
    table.overwrite(
        spark.range(20_000).selectExpr("string(id) video_id", "id views_count")
    )
    base_files = set(table.read().inputFiles())
    for batch_id in range(20):
        write(table, totals(spark, **{"7": batch_id}), Change("stream", batch_id))
    current_files = set(table.read().inputFiles())
    assert base_files <= current_files and len(current_files - base_files) < MAX_LAYERS
    assert count_rows_on_disk(at("t")) < 20_000 + 25

    matching_df = table.read_matching(totals(spark, **{"7": 0}).select("video_id"))
    assert max(get_output_row_counts(matching_df, "HashAggregate")) <= MAX_LAYERS
    assert_rows_equal(matching_df, [("7", expected)])


def test_layers_larger_than_base_are_compacted_into_base(spark, at):
    table = ParquetTable(spark, at("t"), TOTALS)
    for batch_id in range(MAX_LAYERS + 2):
        table.add(totals(spark, a=1), Change("stream", batch_id))
    assert_rows_equal(table.read(), [("a", MAX_LAYERS + 2)])
    assert len(table.read().inputFiles()) == 2


def test_read_between_includes_start_and_excludes_end(spark, location):
    counts = to_hourly_rows(
        *((make_timestamp("23:00") + n * HOUR, "a", n) for n in range(4))
    )
    table = open_table(spark, location, WINDOW_COUNTS)
    table.overwrite(make_df(spark, counts, schemas.WINDOW_COUNTS))
    assert_rows_equal(table.read_between(counts[1][0], counts[3][0]), counts[1:3])
    assert_rows_equal(table.read_between(None, counts[1][0]), counts[:1])


def test_add_and_upsert_can_be_interleaved(spark, location):
    table = open_table(spark, location, TOTALS)
    for batch_id in range(2):
        table.add(totals(spark, a=1, b=1), Change("feed", batch_id))
    table.upsert(totals(spark, a=10, c=None))
    table.add(totals(spark, a=1, b=1, c=1), Change("feed", 2))
    assert_rows_equal(table.read(), [("a", 11), ("b", 3), ("c", None)])


def test_table_remains_usable_after_old_version_files_are_deleted(spark, at):
    for batch_id in range(3):
        ParquetTable(spark, at("t"), TOTALS).add(
            totals(spark, a=1), Change("feed", batch_id)
        )
    old_versions = ParquetTable(spark, at("t"), TOTALS).leftovers()
    assert old_versions == [
        at(f"t/_versions/000000000{version}.json") for version in (1, 2)
    ]
    for file in old_versions:
        os.remove(file)
    for batch_id in (2, 3):
        ParquetTable(spark, at("t"), TOTALS).add(
            totals(spark, a=1), Change("feed", batch_id)
        )
    assert_rows_equal(read_table(spark, at("t"), TOTALS), [("a", 4)])


def test_jdbc_settings_from_spark_conf_are_applied(spark):
    location = make_database_location().replace(";create=true", "")
    with pytest.raises(Exception, match="not found"):
        open_table(spark, location, TOTALS)
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    settings = {"create": "true", "connections": "2", "driver": driver}
    with overridden(
        spark, {f"spark.viewrank.jdbc.{name}": settings[name] for name in settings}
    ):
        table = open_table(spark, location, TOTALS)
    table.overwrite(
        spark.range(5000).selectExpr("string(id) video_id", "id views_count")
    )
    assert table.read().rdd.glom().map(len).collect() == [2500, 2500]


def test_jdbc_trailing_space_key_collision_fails_instead_of_merging_ids(spark):
    table = open_table(spark, make_database_location(), TOTALS)
    table.overwrite(totals(spark, a=1))
    with pytest.raises(Exception, match="duplicate key"):
        table.add(totals(spark, **{"a ": 1}), Change("feed"))
    assert_rows_equal(table.read(), [("a", 1)])


def test_cleanup_removes_only_superseded_directories_from_current_run(
    spark, at, monkeypatch
):
    monkeypatch.setattr(parquet_table, "RETENTION_SECONDS", 0)
    ParquetTable(spark, at("t"), TOTALS).overwrite(totals(spark, a=0))
    (previous_run_dir,) = os.listdir(at("t/_data"))
    table = ParquetTable(spark, at("t"), TOTALS)
    for count in range(1, 6):
        table.overwrite(totals(spark, a=count))
    assert len(os.listdir(at("t/_data"))) == 3
    assert at(f"t/_data/{previous_run_dir}") in table.leftovers()
    assert_rows_equal(table.read(), [("a", 5)])


def test_orphaned_staging_data_is_not_merged(spark, at):
    append_parquet_file(
        at("t/_stage/attempt-killed/part=all"), [("stale", 9)], schemas.TOTALS
    )
    table = ParquetTable(spark, at("t"), TOTALS)
    table.upsert(totals(spark, a=1))
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.leftovers() == [at("t/_stage/attempt-killed")]


def test_concurrent_write_is_detected(spark, at):
    def upsert_with_concurrent_write(target_df, staged_df, merge_key):
        ParquetTable(spark, at("t"), TOTALS).overwrite(totals(spark, other=1))
        return upsert_by_key(target_df, staged_df, merge_key)

    with pytest.raises(FileExistsError):
        ParquetTable(spark, at("t"), TOTALS).upsert(
            totals(spark, a=1), rule=upsert_with_concurrent_write
        )
    assert_rows_equal(read_table(spark, at("t"), TOTALS), [("other", 1)])


def test_open_table_rejects_mismatched_layout(spark, at):
    open_table(spark, at("t"), TOTALS)
    with pytest.raises(ValueError, match="another kind of table"):
        open_table(spark, at("t"), WINDOW_COUNTS)


def test_plain_parquet_can_be_read_but_not_overwritten(spark, at):
    table = ParquetTable(
        spark, append_parquet_file(at("plain"), [("a", 1)], schemas.TOTALS), TOTALS
    )
    with pytest.raises(ValueError, match="holds other files"):
        table.overwrite(totals(spark, b=2))
    assert_rows_equal(table.read(), [("a", 1)])


def test_journal_appends_each_change_once_and_hides_uncommitted_data(spark, at):
    journal = Journal(spark, at("log"))
    append_parquet_file(
        at("log/_stage/attempt-killed/rows"), [("stale", 9)], schemas.TOTALS
    )
    appended = [
        journal.append(totals(spark, a=n), Change("w", n // 2)) for n in range(4)
    ]
    assert appended == [True, False, True, False]
    assert_rows_equal(
        read_files(spark, at("log"), schemas.TOTALS), [("a", 0), ("a", 2)]
    )


@pytest.mark.parametrize("name", ["", "../up", "two words", "it's"])
def test_change_rejects_names_unsafe_for_paths_or_sql(name):
    with pytest.raises(ValueError):
        Change(name)


def test_scratch_directory_is_created_under_shared_root_and_removed_on_scope_exit(
    spark,
):
    with scratch_scope():
        (file,) = materialize(totals(spark, a=1), "trial").inputFiles()
        scratch_dir = Path(file.removeprefix("file://")).parent
        assert scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir", str(scratch_dir.parent))
        )
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()
