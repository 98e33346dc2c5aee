"""Character shingles, MinHash LSH buckets and parity bitmaps, using built-in Spark functions."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.banding import Banding
from viewrank.llm.frames import let
from viewrank.session import overridden

PARITY_WORDS = [f"parity_{word}" for word in range(16)]
# Keeps all of a task's groups in the aggregate's fast hash map, which is probed for every block.
MINHASH_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

# Shingles are sliced from fixed-width UTF-32, so indexing a character needs no scan.
_BYTES_PER_CHAR = 4
# Shingles per update of a line's MinHash signature. Much larger blocks compile to slower code.
_BLOCK_SIZE = 24
# Multiplications planned with this setting wrap on overflow, wherever they are executed later.
_WRAP_ON_OVERFLOW_CONF = {"spark.sql.ansi.enabled": "false"}


def shingle_hashes(line: Column, length: int) -> Column:
    """Return a 64-bit hash per shingle of ``length`` characters. A shorter line is one shingle."""

    def hash_shingles(utf32: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(utf32, length), F.lit(_BYTES_PER_CHAR)
        )
        return F.transform(
            starts, lambda start: F.xxhash64(_shingle_at(utf32, start, length))
        )

    return let(F.encode(line, "UTF-32"), hash_shingles)


def minhash_multipliers(count: int) -> list[int]:
    """Return distinct, deterministic odd multipliers, each a permutation of the 32-bit hashes."""
    return random.Random(0).sample(range(1, 2**31, 2), count)


def band_buckets(
    lines: DataFrame, id_cols: Sequence[str], length: int, banding: Banding
) -> DataFrame:
    """Return the ``id_cols`` of each ``line`` with its LSH ``buckets``, one per MinHash band.

    Each signature value is a minimum over all of the line's shingles under a separate hash
    function: the shingle's 32-bit hash times one of the :func:`minhash_multipliers`. The bands are
    therefore independent, and ``banding.recall`` holds even for lines with few shingles. Shingles
    are aggregated in blocks, with no shuffle if the lines are already partitioned by ``id_cols``.
    """
    utf32 = F.col("wide")
    # Pad the last block by repeating the last shingle, which does not affect the minima.
    starts = (
        F.least(F.col("start") + _BYTES_PER_CHAR * offset, "last")
        for offset in range(_BLOCK_SIZE)
    )
    hash_cols = {
        f"hash_{offset}": F.hash(_shingle_at(utf32, start, length))
        for offset, start in enumerate(starts)
    }
    blocks = (
        lines.select(*id_cols, F.encode("line", "UTF-32").alias("wide"))
        .withColumn("last", _last_shingle_start(utf32, length))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), "last", F.lit(_BYTES_PER_CHAR * _BLOCK_SIZE))
            ),
        )
        .withColumns(hash_cols)
    )

    def compute_minhash(multiplier: int) -> Column:
        products = ", ".join(f"{name} * {multiplier}" for name in hash_cols)
        return F.expr(f"min(least({products}))")

    signature = [
        compute_minhash(multiplier)
        for multiplier in minhash_multipliers(banding.hashes)
    ]
    buckets = [
        F.xxhash64(*signature[band :: banding.bands]) for band in range(banding.bands)
    ]
    with overridden(lines.sparkSession, _WRAP_ON_OVERFLOW_CONF):
        return blocks.groupBy(*id_cols).agg(F.array(buckets).alias("buckets"))


def parity_bitmaps(lines: DataFrame, id_cols: Sequence[str], length: int) -> DataFrame:
    """Return each ``line``'s shingle set ``size`` and a bitmap where each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their shingle sets (Sandes, Teodoro and Melo 2020).
    """
    hash_col = F.col("hash")
    word_index = F.shiftright(hash_col, 6).bitwiseAND(len(PARITY_WORDS) - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
    parity_cols = (
        F.bit_xor(F.when(F.col("word") == index, F.col("bits")).otherwise(0)).alias(
            name
        )
        for index, name in enumerate(PARITY_WORDS)
    )
    return (
        lines.withColumn(
            "shingles", F.array_distinct(shingle_hashes(F.col("line"), length))
        )
        .select(*id_cols, F.explode_outer("shingles").alias("hash"))
        .groupBy(*id_cols, word_index.alias("word"))
        .agg(F.count("*").alias("size"), F.bit_xor(bit_mask).alias("bits"))
        .groupBy(*id_cols)
        .agg(F.sum("size").alias("size"), *parity_cols)
    )


def _last_shingle_start(utf32: Column, length: int) -> Column:
    return F.greatest(F.length(utf32) - _BYTES_PER_CHAR * length + 1, F.lit(1))


def _shingle_at(utf32: Column, start: Column, length: int) -> Column:
    return F.substring(utf32, start, _BYTES_PER_CHAR * length)
