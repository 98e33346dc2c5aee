"""The count-min sketch (Cormode and Muthukrishnan, 2005) as a table of counters.

Updates aggregate into ``width * depth`` cells and lookups join against those cells, so neither
has to shuffle the items. With non-negative weights that sum to N, the sketch never underestimates,
and with probability ``1 - exp(-depth)`` it overestimates by at most ``e * N / width``.

Spark's built-in ``count_min_sketch`` takes no weights and returns a blob that cannot be queried.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.hashing import HashAlgorithm, item_hash
from viewrank.operators.joins import broadcast_if_small, join_null_safe
from viewrank.sources.scratch import materialize

_CELL_KEY = ("hash_row", "bucket_no")


@dataclass(frozen=True)
class SketchShape:
    """The parameters of a sketch. Only sketches with the same shape can be merged."""

    width: int = 2048
    depth: int = 5
    seed: int = 42
    hashing: HashAlgorithm = HashAlgorithm.XXHASH64

    def __post_init__(self) -> None:
        if self.width < 1 or self.depth < 1:
            raise ValueError("a sketch needs a width and a depth of at least 1")
        if self.hashing not in list(HashAlgorithm):
            raise ValueError(f"unknown hashing {self.hashing!r}")

    @property
    def size(self) -> int:
        """The number of counters."""
        return self.width * self.depth

    def buckets(self, item_col: str) -> list[Column]:
        """Return the item's bucket index for each hash row."""
        hashes = (
            item_hash(F.col(item_col), hash_row, self.seed, self.hashing)
            for hash_row in range(self.depth)
        )
        return [F.pmod(value, F.lit(self.width)) for value in hashes]


SHAPE_COLUMNS = tuple(field.name for field in fields(SketchShape))


@dataclass(frozen=True)
class Sketch:
    """A count-min sketch, or one sketch per group of the ``per`` columns.

    ``cells`` has those columns, ``hash_row``, ``bucket_no`` and ``counter``; missing cells are 0.
    """

    cells: DataFrame
    shape: SketchShape
    per: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        shape: SketchShape,
        item_col: str = "item",
        weight: str | None = "weight",
        per: Sequence[str] = (),
    ) -> "Sketch":
        """Build a sketch from the non-null items. A missing or null ``weight`` counts as 1."""
        weight_expr = F.lit(1) if weight is None else F.coalesce(weight, F.lit(1))
        items = df.filter(F.col(item_col).isNotNull()).select(
            *per, item_col, weight_expr.alias("weight")
        )
        if shape.hashing == HashAlgorithm.MD5:
            # Pre-aggregate: MD5 hashing costs more than shuffling each task's distinct items.
            items = items.groupBy(*per, item_col).agg(F.sum("weight").alias("weight"))
        return cls(
            aggregate_cells(items, shape.buckets(item_col), per), shape, tuple(per)
        )

    @classmethod
    def from_stored(
        cls,
        stored: DataFrame,
        expected_shape: SketchShape | None = None,
        per: Sequence[str] = (),
    ) -> "Sketch":
        """Load a sketch from :meth:`to_stored` rows, raising on mixed or unexpected shapes."""
        shapes = {
            SketchShape(*row)
            for row in stored.select(*SHAPE_COLUMNS).distinct().take(2)
        }
        shapes |= {expected_shape} if expected_shape else set()
        _require_same_shape(shapes)
        shape = shapes.pop() if shapes else SketchShape()
        return cls(stored.select(*per, *_CELL_KEY, "counter"), shape, tuple(per))

    def to_stored(self) -> DataFrame:
        """Return the cells with the shape columns needed to load the sketch again."""
        shape = {**asdict(self.shape), "hashing": str(self.shape.hashing)}
        return self.cells.withColumns(
            {name: F.lit(value) for name, value in shape.items()}
        )

    def computed(self) -> "Sketch":
        """Return this sketch with its cells materialized, for reuse across queries."""
        return replace(self, cells=materialize(self.cells, "sketch"))

    def merge(self, other: "Sketch") -> "Sketch":
        """Merge two sketches of the same shape by summing their counters."""
        _require_same_shape({self.shape, other.shape})
        combined = replace(self, cells=self.cells.unionByName(other.cells))
        return combined.merge_groups(**{name: F.col(name) for name in self.per})

    def merge_groups(self, **per: Column) -> "Sketch":
        """Roll up grouped sketches into coarser groups, such as days into weeks."""
        groups = self.cells.groupBy(
            *(column.alias(name) for name, column in per.items()), *_CELL_KEY
        )
        return Sketch(
            groups.agg(F.sum("counter").alias("counter")), self.shape, tuple(per)
        )

    def all_cells(self) -> DataFrame:
        """Return every cell of an ungrouped sketch, filling missing cells with 0."""
        self.require_ungrouped()
        zeros = self.cells.sparkSession.range(self.shape.width).select(
            F.explode(F.sequence(F.lit(0), F.lit(self.shape.depth - 1))).alias(
                "hash_row"
            ),
            F.col("id").alias("bucket_no"),
            F.lit(0).alias("counter"),
        )
        return self.merge(Sketch(zeros, self.shape)).cells

    def total(self) -> Column:
        """Return the exact total weight of an ungrouped sketch: the sum of any one hash row."""
        self.require_ungrouped()
        first_row = self.cells.filter(F.col("hash_row") == 0)
        return first_row.agg(F.coalesce(F.sum("counter"), F.lit(0))).scalar()

    def cells_at_most(self) -> int:
        """Return an upper bound on the number of cells. Triggers a count for grouped sketches."""
        return self.cells.count() if self.per else self.shape.size

    def estimate(self, probes: DataFrame, item_col: str = "item") -> DataFrame:
        """Add an ``estimate`` column with the minimum counter for each row's item."""
        return look_up_estimates(
            probes,
            self.shape.buckets(item_col),
            self.cells,
            self.per,
            self.cells_at_most(),
        )

    def require_ungrouped(self) -> None:
        """Raise ``ValueError`` if the sketch is grouped."""
        if self.per:
            raise ValueError("this needs a single sketch; merge the groups first")


def filter_valid_items(updates: DataFrame) -> DataFrame:
    """Keep non-null items with non-negative weights (default 1), as the error bounds require."""
    weighted = updates.withColumn("weight", F.coalesce("weight", F.lit(1)))
    return weighted.filter(F.col("item").isNotNull() & (F.col("weight") >= 0))


def aggregate_cells(
    df: DataFrame, buckets: Sequence[Column], per: Sequence[str]
) -> DataFrame:
    """Sum ``weight`` into one counter per group, hash row and bucket."""
    exploded = df.select(
        *per, F.posexplode(F.array(*buckets)).alias(*_CELL_KEY), "weight"
    )
    return exploded.groupBy(*per, *_CELL_KEY).agg(F.sum("weight").alias("counter"))


def look_up_estimates(
    probes: DataFrame,
    buckets: Sequence[Column],
    cells: DataFrame,
    per: Sequence[str],
    cells_at_most: int,
    how: str = "left",
) -> DataFrame:
    """Add an ``estimate`` column with the minimum counter across each probe's buckets.

    Joining once per hash row avoids regrouping the probes afterwards. All joins use the same
    indexed cells, so a single broadcast is reused. A missing cell counts as 0, unless ``how`` is
    ``inner``, which drops the probe.
    """
    depth = len(buckets)
    cell_index = (F.col("bucket_no") * depth + F.col("hash_row")).alias("_cell")
    indexed_cells = cells.select(*per, cell_index, F.col("counter").alias("_counter"))
    indexed_cells = broadcast_if_small(indexed_cells, cells_at_most)
    running_min = F.least("estimate", F.coalesce("_counter", F.lit(0)))

    def join_hash_row(acc: DataFrame, hash_row: int) -> DataFrame:
        keyed = acc.withColumn("_cell", buckets[hash_row] * depth + hash_row)
        joined = join_null_safe(keyed, indexed_cells, per, how, also_on=["_cell"])
        return joined.select(*probes.columns, running_min.alias("estimate"))

    return reduce(
        join_hash_row,
        range(depth),
        probes.withColumn("estimate", F.lit(None).cast("bigint")),
    )


def _require_same_shape(shapes: set[SketchShape]) -> None:
    if len(shapes) > 1:
        shapes_text = " and ".join(sorted(map(str, shapes)))
        raise ValueError(
            f"sketches with different parameters cannot be merged: {shapes_text}"
        )
