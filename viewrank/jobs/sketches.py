"""Jobs that build, store and merge count-min sketches."""

from pyspark.sql import DataFrame, SparkSession

from viewrank import schemas
from viewrank.functions import times
from viewrank.functions.hashing import HashAlgorithm
from viewrank.functions.times import Period
from viewrank.operators.counts import count_per_period
from viewrank.operators.heavy_items import top_k_items
from viewrank.operators.ordering import validate_k
from viewrank.operators.sketch import SketchShape, Sketch, filter_valid_items
from viewrank.operators.views import counted_views
from viewrank.sources import layouts
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import open_folder_table, read_table


def top_items(
    spark: SparkSession, *, items: str, k: int = 10, shape: SketchShape = SketchShape()
) -> DataFrame:
    """Estimate the top k items by total weight using a fixed-size count-min sketch."""
    validate_k(k)
    valid_items = filter_valid_items(read_files(spark, items, schemas.WEIGHTED_ITEMS))
    return top_k_items(Sketch.of(valid_items, shape).computed(), valid_items, k)


def store_daily_sketches(
    spark: SparkSession,
    *,
    archive: str,
    sketches: str,
    shape: SketchShape = SketchShape(hashing=HashAlgorithm.MD5)
) -> None:
    """Write a sketch of each day's views with its parameters, overwriting that day's partition."""
    views = counted_views(read_files(spark, archive, schemas.VIEW_EVENTS))
    counts = count_per_period(views, Period.DAY)
    daily = Sketch.of(counts, shape, "video_id", "view_count", per=["start_time"])
    open_folder_table(spark, sketches, layouts.DAILY_SKETCHES).replace_partitions(
        daily.to_stored()
    )


def weekly_sketches(spark: SparkSession, *, sketches: str) -> DataFrame:
    """Merge stored daily sketches into one per week, failing if their parameters differ."""
    daily_df = read_table(spark, sketches, layouts.DAILY_SKETCHES)
    week_start = times.utc_date(times.floor_time("start_time", times.WEEK))
    return (
        Sketch.from_stored(daily_df, per=["start_time"])
        .merge_groups(week_start=week_start)
        .cells
    )
