"""View-counting rules: handling of missing ids and self-views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.schemas import ID_COLUMNS


def fill_missing_ids(views: DataFrame) -> DataFrame:
    """Replace null ids with the empty string."""
    return views.withColumns({name: F.coalesce(name, F.lit("")) for name in ID_COLUMNS})


def is_self_view() -> Column:
    """Check whether the viewer and owner ids match exactly, including when both are empty."""
    return F.col("user_id") == F.col("owner_id")


def counted_views(events: DataFrame) -> DataFrame:
    """Fill missing ids and filter out self-views. Repeated views are not deduplicated."""
    return fill_missing_ids(events).filter(~is_self_view())


def filter_timestamped(views: DataFrame) -> DataFrame:
    """Keep views with a non-null ``viewed_at``, which is needed to assign a window."""
    return views.filter(F.col("viewed_at").isNotNull())
