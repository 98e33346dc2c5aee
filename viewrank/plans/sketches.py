"""Approximate queries using fixed-size count-min sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.hashing import HashAlgorithm
from viewrank.functions.times import HOUR, floor_time
from viewrank.jobs.sketches import store_daily_sketches, top_items, weekly_sketches
from viewrank.operators.heavy_items import top_k_items_per_group, find_heavy_hitters
from viewrank.operators.membership import SeenFilter
from viewrank.operators.sketch import SketchShape, Sketch, filter_valid_items
from viewrank.operators.sketch_sizing import run_width_trials
from viewrank.operators.views import filter_timestamped
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import Workspace, read_archived_views
from viewrank.sources.inputs import input_location, read_input

_SMALL_AND_PORTABLE = SketchShape(width=100, hashing=HashAlgorithm.MD5)


def sketch_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all counters of a small sketch of the weighted items.

    The sketch uses MD5 hashing so that other systems can query or merge it.
    """
    return Sketch.of(
        read_input(spark, sf_dir, "sketch_adds"), _SMALL_AND_PORTABLE
    ).all_cells()


SKETCH_CELLS_SQL = f"""
WITH added AS (
    SELECT hash_row, {sql.md5_hash_sql("item")} % 100 AS bucket_no, coalesce(weight, 1) AS weight
    FROM (SELECT *, unnest(range(5)) AS hash_row FROM sketch_adds WHERE item IS NOT NULL)
    UNION ALL
    SELECT cell // 100, cell % 100, 0 FROM range(500) cells(cell)
)
SELECT hash_row::INT AS hash_row, bucket_no, sum(weight)::BIGINT AS counter FROM added GROUP BY ALL
"""


def sketch_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the weight of every stored video, including those never added to the sketch."""
    sketch = Sketch.of(
        filter_valid_items(read_input(spark, sf_dir, "sketch_adds")), SketchShape()
    )
    return sketch.estimate(
        read_input(spark, sf_dir, "videos").select("video_id"), "video_id"
    )


def sketch_top_items(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top k items by estimated weight."""
    return top_items(spark, items=input_location(sf_dir, "sketch_adds"), k=k)


def sketch_heavy_hitters(
    spark: SparkSession, sf_dir: str, one_in: int = 200
) -> DataFrame:
    """Return videos estimated to have at least ``1 / one_in`` of all views (0.5% by default).

    False positives are possible, but false negatives are not.
    """
    views = read_archived_views(spark, sf_dir)
    sketch = Sketch.of(views, SketchShape(), "video_id", weight=None).computed()
    heavy_hitters = find_heavy_hitters(sketch, views, one_in, "video_id")
    return heavy_hitters.withColumnRenamed("total", "total_views")


def sketch_leaders_per_hour(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return approximate hourly leaderboards, using one sketch per hour."""
    timestamped_views = filter_timestamped(read_archived_views(spark, sf_dir))
    views = timestamped_views.withColumn("start_time", floor_time("viewed_at", HOUR))
    sketch = Sketch.of(
        views, SketchShape(), "video_id", weight=None, per=["start_time"]
    ).computed()
    return top_k_items_per_group(sketch, views, k, "video_id")


def merge_daily_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches of the archive and merge them into weekly sketches."""
    workspace = Workspace(spark, sf_dir)
    sketches_path = workspace.output("daily_sketches")
    store_daily_sketches(
        spark, archive=workspace.input("view_events"), sketches=sketches_path
    )
    return weekly_sketches(spark, sketches=sketches_path)


MERGE_DAILY_SKETCHES_SQL = f"""
WITH {sql.VIEWS}
SELECT date_trunc('week', viewed_at)::DATE AS week_start, hash_row,
       {sql.md5_hash_sql("video_id")} % 2048 AS bucket_no, count(*) AS counter
FROM (SELECT *, unnest(range(5))::INT AS hash_row FROM timed_views) GROUP BY ALL
"""


def size_sketch_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return width trials, doubling from 100 until no overcount exceeds 0.1% of total weight."""
    return run_width_trials(
        read_input(spark, sf_dir, "sketch_adds"), _SMALL_AND_PORTABLE, one_in=1000
    )


SIZE_SKETCH_WIDTH_SQL = f"""
WITH items AS (
    SELECT item, sum(coalesce(weight, 1)) AS weight FROM sketch_adds a
    WHERE item IS NOT NULL AND coalesce(a.weight, 1) >= 0 GROUP BY item
), hashed AS (
    SELECT *, {sql.md5_hash_sql("item")} AS hash, unnest(range(1, 21)) AS round_no
    FROM (SELECT *, unnest(range(5)) AS hash_row FROM items)
), counters AS (
    SELECT round_no, item, sum(weight) OVER (
               PARTITION BY round_no, hash_row, hash % (100 << (round_no - 1))) - weight AS excess
    FROM hashed
), overcounts AS (
    SELECT round_no, min(excess) AS overcount FROM counters GROUP BY round_no, item
    UNION ALL
    SELECT 1, 0
), trials AS (
    SELECT round_no::INT AS round_no, 100 << (round_no - 1) AS width,
           max(overcount)::BIGINT AS max_overcount,
           count_if(overcount > 0)::BIGINT AS overcounted_items
    FROM overcounts GROUP BY overcounts.round_no
)
SELECT * FROM trials
WHERE round_no <= (
    SELECT coalesce(min(round_no), 20) FROM trials
    WHERE max_overcount * 1000 <= (SELECT coalesce(sum(weight), 0) FROM items))
"""


def seen_item_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each stored video for possible membership in a Bloom filter of the added items."""
    bloom_filter = SeenFilter.of(read_input(spark, sf_dir, "sketch_adds"))
    return bloom_filter.probe(
        read_input(spark, sf_dir, "videos").select("video_id"), "video_id"
    )
