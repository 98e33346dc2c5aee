"""Tests for the CLI and the table paths and Kafka URIs it accepts."""

from pathlib import Path

import pytest

from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    make_df,
    make_timestamp,
)
from viewrank import cli, schemas
from viewrank.session import overridden
from viewrank.sources.connections import connection_settings
from viewrank.sources.topics import KafkaTopic, from_kafka_columns, to_kafka_columns


@pytest.fixture
def command(spark):
    def run_cli(job: str, **options) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([job, *flags], spark)

    return run_cli


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_help_prints_job_description(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["rank-hourly"],
        ["top-videos", "--archive=a", "--period=Hour", "--slide=soon"],
    ],
)
def test_rejects_missing_or_invalid_options(argv):
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)


def test_loads_updates_and_shows_totals_table(command, at, capsys):
    command(
        "load-table",
        kind="totals",
        source=append_parquet_file(at("plain"), [("clip", 40)], schemas.TOTALS),
        table=at("totals"),
    )
    for _ in range(2):
        record = (0, 0, make_timestamp("05:00"), None, b'{"video_id":"clip"}')
        append_parquet_file(at("topic"), [record], schemas.TOPIC_RECORDS)
    paths = {name: at(name) for name in ("topic", "totals", "quarantine", "checkpoint")}
    command("count-totals", **paths, max_files=1)
    command("show-table", kind="totals", table=at("totals"))
    assert "|clip    |42 " in capsys.readouterr().out
    command("list-leftovers", kind="totals", table=at("totals"))
    stdout = capsys.readouterr().out
    assert at("totals/_versions/0000000001.json") in stdout
    assert at("totals/_data") not in stdout


def test_reads_connection_settings_from_file(spark, command, at):
    # The password is fake test data.
    Path(at("settings")).write_text(
        "# the broker\nkafka.sasl.jaas.config = password=example\n"
    )
    parquet_path = append_parquet_file(at("plain"), [], schemas.TOTALS)
    with overridden(spark, {"spark.viewrank.kafka.sasl.jaas.config": ""}):
        command(
            "show-table",
            kind="totals",
            table=parquet_path,
            connection_settings=at("settings"),
        )
        topic = KafkaTopic.at(
            "kafka://one:9092/views", connection_settings(spark, "kafka")
        )
    assert topic.source_options()["kafka.sasl.jaas.config"] == "password=example"


def test_board_store_rejects_partitioning_override(command, at):
    with pytest.raises(ValueError, match="day and hour"):
        command(
            "load-table",
            kind="boards",
            source=at("in"),
            table=at("out"),
            partitioning="whole",
        )


def test_parses_timestamp_and_duration_options_and_saves_result(spark, command, at):
    views = [
        ("u", "v", "o", make_timestamp(time), make_timestamp(time))
        for time in ("05:14", "05:15", "06:14")
    ]
    command(
        "top-videos",
        archive=append_parquet_file(at("archive"), views, schemas.VIEW_EVENTS),
        period="Hour",
        slide="15 minutes",
        as_of="2024-01-01T08:20+02:00",
        save=at("result"),
    )
    assert_rows_equal(
        spark.read.parquet(at("result")),
        [(make_timestamp("05:15"), make_timestamp("06:15"), 1, "v", 2)],
    )


def test_sketch_uses_width_and_depth_options(spark, command, at):
    items_path = append_parquet_file(
        at("items"), [("a", 3), ("b", 4)], schemas.WEIGHTED_ITEMS
    )
    command("top-items", items=items_path, k=1, width=1, depth=2, save=at("result"))
    assert_rows_equal(spark.read.parquet(at("result")), [(1, "b", 7)])


def test_custom_sql_can_query_stored_tables(spark, command, at):
    hourly_row = (make_timestamp("05:00"), make_timestamp("06:00"), "clip", 3)
    command(
        "query-counts",
        sql="SELECT views_count - view_count AS older FROM hourly_views NATURAL JOIN videos",
        hourly=append_parquet_file(at("hourly"), [hourly_row], schemas.WINDOW_COUNTS),
        totals=append_parquet_file(at("totals"), [("clip", 40)], schemas.TOTALS),
        save=at("result"),
    )
    assert_rows_equal(spark.read.parquet(at("result")), [(37,)])


def test_runs_predefined_query_by_name(spark, command, at, empty_tables):
    command("run-query", name="totals_extremes", inputs=empty_tables, save=at("result"))
    assert_rows_equal(spark.read.parquet(at("result")), [(0, None, None, None, None)])
    with pytest.raises(ValueError, match="unknown query"):
        command("run-query", name="nonsense", inputs=empty_tables)


def test_kafka_source_starts_from_earliest_offset():
    assert KafkaTopic.at("kafka://one:9092,two:9092/views").source_options(500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "views",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        KafkaTopic.at("kafka://one:9092")


def test_kafka_column_round_trip_preserves_key_and_value_bytes(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = from_kafka_columns(
        make_df(spark, [(b"k", b"v", 2, 7, make_timestamp("05:00"))], kafka_schema)
    )
    assert records_df.dtypes == make_df(spark, [], schemas.TOPIC_RECORDS).dtypes
    assert_rows_equal(records_df, [(2, 7, make_timestamp("05:00"), b"k", b"v")])
    assert_rows_equal(to_kafka_columns(records_df), [(b"k", b"v")])
