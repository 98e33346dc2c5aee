"""Replay stored rows into a stream in arrival order, one day at a time.

Lateness depends on batch order, and a file source only tracks file order. Partitioning by day
first produces batches in arrival order, regardless of their size.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.functions.times import utc_date
from viewrank.sources.files import HadoopFileSystem, stage
from viewrank.sources.parquet import read_files, write_files
from viewrank.streaming.runner import process_all_available

_DELIVERY_DAY_COLUMN = "delivery_day"


def replay_by_day(
    df: DataFrame,
    arrival_column: str,
    landing_dir: str,
    consumers: Sequence[StreamingQuery],
    before: date | None = None,
    after_each: Callable[[date], None] = lambda day: None,
) -> None:
    """Publish rows to ``landing_dir`` by the UTC date of ``arrival_column``, oldest day first.

    The running ``consumers``, ordered upstream first, process each day before the next is
    published. Each day is published only once, so only complete days are included: those earlier
    than ``before``, or by default all but the latest. A rerun resumes after the last published day,
    and fails if rows have since been added to that day or an earlier one.
    """
    fs = HadoopFileSystem(df.sparkSession, landing_dir)
    dated_rows = df.withColumn(_DELIVERY_DAY_COLUMN, utc_date(arrival_column))
    before = before or dated_rows.agg(F.max(_DELIVERY_DAY_COLUMN)).first()[0]
    pending_rows = dated_rows.filter(F.col(_DELIVERY_DAY_COLUMN) < F.lit(before))

    if delivered_days := fs.split_values(landing_dir, _DELIVERY_DAY_COLUMN):
        # The previous replay may have stopped before its last published day was processed.
        process_all_available(consumers)
        last_day = date.fromisoformat(delivered_days[-1])
        _require_no_late_rows(
            dated_rows.filter(F.col(_DELIVERY_DAY_COLUMN) <= last_day), landing_dir
        )
        pending_rows = pending_rows.filter(F.col(_DELIVERY_DAY_COLUMN) > last_day)

    with stage(df.sparkSession, landing_dir) as staging_dir:
        write_files(pending_rows, staging_dir, split_by=_DELIVERY_DAY_COLUMN)
        for day in fs.split_values(staging_dir, _DELIVERY_DAY_COLUMN):
            fs.publish(
                f"{staging_dir}/{_DELIVERY_DAY_COLUMN}={day}",
                f"{landing_dir}/{_DELIVERY_DAY_COLUMN}={day}",
            )
            process_all_available(consumers)
            after_each(date.fromisoformat(day))


def _require_no_late_rows(expected_rows: DataFrame, landing_dir: str) -> None:
    delivered_rows = read_files(
        expected_rows.sparkSession, landing_dir, f"{_DELIVERY_DAY_COLUMN} date"
    )
    late_rows = expected_rows.select(_DELIVERY_DAY_COLUMN).exceptAll(delivered_rows)
    count, first_day = late_rows.agg(F.count("*"), F.min(_DELIVERY_DAY_COLUMN)).first()
    if count:
        raise ValueError(
            f"{count} rows were added to days that are already delivered, from {first_day} on; "
            "replay with a new checkpoint and output"
        )
