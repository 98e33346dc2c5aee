"""Input and scratch output paths for queries and the jobs they run."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewrank.operators.views import counted_views
from viewrank.sources.files import HadoopFileSystem
from viewrank.sources.inputs import input_location, read_input
from viewrank.sources.layouts import TableLayout
from viewrank.sources.parquet import read_files
from viewrank.sources.scratch import scratch_folder
from viewrank.sources.tables import open_table
from viewrank.streaming.replay import replay_by_day


def read_archived_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the archived view events, excluding self-views."""
    return counted_views(read_input(spark, sf_dir, "view_events"))


class Workspace:
    """An input directory paired with a new scratch directory for one run's outputs."""

    def __init__(self, spark: SparkSession, sf_dir: str) -> None:
        self._spark = spark
        self._inputs = sf_dir
        self._outputs = scratch_folder(spark, "run")

    def input(self, name: str) -> str:
        """Return the path of the named input."""
        return input_location(self._inputs, name)

    def output(self, name: str) -> str:
        """Return the path for the named output in the scratch directory."""
        return f"{self._outputs}/{name}"

    def copy(self, name: str, layout: TableLayout) -> str:
        """Copy an input into a writable scratch table and return its path."""
        input_df = read_files(self._spark, self.input(name), layout.schema)
        open_table(self._spark, self.output(name), layout).overwrite(input_df)
        return self.output(name)

    def inbox(self) -> str:
        """Return the landing directory that :meth:`replay` writes to, creating it if needed."""
        HadoopFileSystem(self._spark, self._outputs).make_folder(self.output("inbox"))
        return self.output("inbox")

    def replay(
        self,
        name: str,
        arrival_col: str,
        queries: Sequence[StreamingQuery],
        on_day_complete: Callable[[date], None] = lambda day: None,
    ) -> None:
        """Replay an entire input in daily batches to streaming queries reading :meth:`inbox`."""
        input_df = read_input(self._spark, self._inputs, name)
        replay_by_day(
            input_df, arrival_col, self.inbox(), queries, date.max, on_day_complete
        )
