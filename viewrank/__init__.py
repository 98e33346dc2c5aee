"""Count video views and rank the most viewed videos, in batch and streaming Spark jobs."""

from viewrank.functions.times import Period
from viewrank.operators.leaders import get_top_k
from viewrank.operators.views import counted_views
from viewrank.session import build_session

__all__ = ["Period", "build_session", "counted_views", "get_top_k"]
