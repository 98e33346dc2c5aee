"""Schemas, primary keys and partitioning of the tables that the jobs maintain."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.functions import times
from viewrank.functions.keys import is_hourly_board

HOURLY_BOARDS = "hourly"


class Partitioning(StrEnum):
    """A table's partitioning scheme. Partitions are the unit of reads and rewrites."""

    WHOLE = "whole"
    DAY = "day"
    HOUR = "hour"
    BOARD_KIND = "board-kind"

    @property
    def is_by_time(self) -> bool:
        """Whether partitions are time-based and so accumulate; other schemes have at most two."""
        return self in (Partitioning.DAY, Partitioning.HOUR)

    def column(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self is Partitioning.DAY:
            return times.utc_date("start_time").cast("string")
        if self is Partitioning.HOUR:
            return F.substring_index(times.format_iso_millis("start_time"), ":", 1)
        if self is Partitioning.BOARD_KIND:
            return F.when(is_hourly_board(), HOURLY_BOARDS).otherwise("other")
        return F.lit("all")

    def overlapping(
        self, partitions: Iterable[str], since: datetime | None, until: datetime | None
    ) -> set[str]:
        """Return the partitions that may contain a window starting in ``[since, until)``."""
        if not self.is_by_time:
            return set(partitions)
        duration = times.DAY if self is Partitioning.DAY else times.HOUR
        start_times = {
            name: times.to_utc(datetime.fromisoformat(name)) for name in partitions
        }
        return {
            name
            for name, start in start_times.items()
            if (since is None or start >= times.floor_datetime(since, duration))
            and (until is None or start < times.to_utc(until))
        }


@dataclass(frozen=True)
class TableLayout:
    """Defines a table with one row per ``key``. A row's partition depends only on its key."""

    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning = Partitioning.WHOLE

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to Spark type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.types if name not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts)


_SKETCH_SCHEMA = (
    "width bigint, depth int, seed bigint, hashing string, "
    "hash_row int, bucket_no bigint, counter bigint"
)

TOTALS = TableLayout(schemas.TOTALS, ("video_id",))
WINDOW_COUNTS = TableLayout(
    schemas.WINDOW_COUNTS, schemas.WINDOW_AND_VIDEO, Partitioning.DAY
)
EPOCH_COUNTS = TableLayout(
    schemas.COUNT_UPDATES, schemas.WINDOW_AND_VIDEO, Partitioning.DAY
)
PERIOD_COUNTS = TableLayout(
    f"period_name string, {schemas.WINDOW_COUNTS}",
    ("period_name", *schemas.WINDOW_AND_VIDEO),
    Partitioning.DAY,
)
BOARDS = TableLayout(
    schemas.BOARD_ENTRIES, ("board_key", "video_id"), Partitioning.BOARD_KIND
)
WINDOW_LEADERS = TableLayout(
    "start_time timestamp, end_time timestamp, place int, video_id string, view_count bigint",
    (*schemas.WINDOW, "place"),
    Partitioning.DAY,
)
ALL_TIME_LEADERS = TableLayout(f"place int, {schemas.TOTALS}", ("place",))
TOP_ITEMS = TableLayout("place int, item string, estimate bigint", ("place",))
SKETCH = TableLayout(_SKETCH_SCHEMA, ("hash_row", "bucket_no"))
DAILY_SKETCHES = TableLayout(
    f"start_time timestamp, {_SKETCH_SCHEMA}",
    ("start_time", *SKETCH.key),
    Partitioning.DAY,
)

LAYOUTS_BY_NAME = {
    "totals": TOTALS,
    "window-counts": WINDOW_COUNTS,
    "epoch-counts": EPOCH_COUNTS,
    "period-counts": PERIOD_COUNTS,
    "boards": BOARDS,
    "window-leaders": WINDOW_LEADERS,
    "all-time-leaders": ALL_TIME_LEADERS,
    "top-items": TOP_ITEMS,
    "sketch": SKETCH,
    "daily-sketches": DAILY_SKETCHES,
}
