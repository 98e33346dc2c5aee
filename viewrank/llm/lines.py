"""Exact and near-duplicate line deduplication using only built-in Spark functions.

Exact duplicates are collapsed first, so a line repeated a billion times becomes a single *node*
with an ID and the position of its first occurrence. Nodes get MinHash signatures over their
character shingles and are grouped into LSH buckets. Candidate pairs whose exact Jaccard similarity
meets the threshold become edges, and union-find merges them into connected components.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm import char_shingles
from viewrank.llm.banding import banding_with_rows
from viewrank.llm.char_shingles import PARITY_WORDS, shingle_hashes
from viewrank.llm.components import find_roots, merge_components
from viewrank.llm.crowds import Crowds, tile_join_side, join_narrow
from viewrank.llm.frames import (
    let,
    deduplicate_by_doc_id,
    small_or_shuffled,
    store,
    unique_column_name,
)
from viewrank.operators.checks import select_with_pushdown_barrier
from viewrank.operators.joins import broadcast_if_small
from viewrank.session import overridden

_WHITESPACE = " \t\v\f\r"
# Distinct lines are identified by a 128-bit hash.
_KEY_COLUMNS = ["key_high", "key_low"]
# For size estimates, an array of this many line numbers counts as one narrow row.
_NUMBERS_PER_ROW = 8
# Bits of a long needed to hold node IDs generated by up to 2 ** 25 tasks.
_NODE_BITS = 58


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicates lines, keeping the first in each connected component of similar lines.

    Lines are trimmed and compared by their sets of character shingles of length ``shingle``; a
    shorter line is treated as a single shingle. Each LSH band has ``band_rows`` hashes, and the
    band count is chosen so that a pair exactly at ``threshold`` is found with probability
    ``recall``. Lines shorter than ``min_chars`` are never removed. Pairwise comparisons within a
    bucket are split into tiles of about ``tile_lines`` by ``tile_lines`` lines.
    """

    threshold: float = 0.8
    shingle: int = 9
    band_rows: int = 4
    recall: float = 0.99
    min_chars: int = 1
    tile_lines: int = 2000

    def __post_init__(self) -> None:
        if min(self.shingle, self.tile_lines) < 1:
            raise ValueError("shingle and tile_lines must be at least 1")

    def clean(self, docs: DataFrame, count_as: str = "lines_removed") -> DataFrame:
        """Remove duplicate lines and report the number removed per document in ``count_as``.

        Null texts, empty texts and blank lines are unchanged, and a text whose lines are all
        removed becomes empty. Other columns are preserved, but an existing ``count_as`` column is
        overwritten. Null and duplicate IDs are handled by :func:`deduplicate_by_doc_id`.
        """
        docs = deduplicate_by_doc_id(docs)
        first_lines_col, result_col = (
            unique_column_name(docs, f"{count_as}_{name}")
            for name in ("firsts", "result")
        )

        def deduplicate_lines(lines: Column) -> Column:
            def drop_lines(removed_indices: Column) -> Column:
                retained_lines = F.transform(
                    F.array_except(indices, removed_indices), lambda i: lines[i]
                )
                text = F.when(
                    F.size(removed_indices) > 0, F.array_join(retained_lines, "\n")
                )
                return F.struct(
                    text.alias("text"), F.array_size(removed_indices).alias("gone")
                )

            indices = F.sequence(F.lit(0), F.array_size(lines) - 1)
            candidate_indices = F.array_except(
                indices, F.coalesce(first_lines_col, F.array())
            )
            return let(
                F.filter(
                    candidate_indices, lambda i: self._takes_part(_trim_line(lines[i]))
                ),
                drop_lines,
            )

        joined = docs.join(
            _group_lines_by_document(self._first_lines(docs), first_lines_col),
            "doc_id",
            "left",
        )
        updates = {
            "text": F.coalesce(F.col(result_col)["text"], "text"),
            count_as: F.coalesce(F.col(result_col)["gone"], F.lit(0)),
        }
        with_result = select_with_pushdown_barrier(
            joined, ["*"], {result_col: let(F.split("text", "\n"), deduplicate_lines)}
        )
        return with_result.withColumns(updates).drop(first_lines_col, result_col)

    def _first_lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``line_no`` of the first line in each component."""
        with overridden(docs.sparkSession, char_shingles.MINHASH_CONF):
            nodes = store(self._signed_nodes(docs), "line-signatures")
        buckets, members = _find_shared_buckets(nodes)
        positions = nodes.select("node", "doc_id", "line_no")
        candidates = small_or_shuffled(
            store(members.select("node").distinct(), "line-candidates")
        )
        texts = store(
            _join_line_text(positions.join(candidates, "node"), docs), "line-texts"
        )

        roots = small_or_shuffled(
            self._roots(buckets, members, texts.select("node", "line"))
        )
        components = texts.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        first_node = F.min_by("node", F.struct("doc_id", "line_no")).alias("node")
        duplicates = texts.select("node").join(
            components.groupBy("root").agg(first_node), "node", "anti"
        )
        return positions.join(
            small_or_shuffled(store(duplicates, "line-losers")), "node", "anti"
        )

    def _signed_nodes(self, docs: DataFrame) -> DataFrame:
        """Return each distinct line's first position, number of ``copies`` and LSH ``buckets``."""
        lines = docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        # Extract the fields inside the aggregate, or codegen would re-extract them for every shingle.
        first_position = F.min(F.struct("doc_id", "line_no"))
        distinct_lines = (
            lines.withColumn("line", _trim_line(F.col("line")))
            .groupBy(
                *(F.xxhash64(F.lit(name), "line").alias(name) for name in _KEY_COLUMNS)
            )
            .agg(
                first_position["doc_id"].alias("doc_id"),
                first_position["line_no"].alias("line_no"),
                F.count("*").alias("copies"),
                F.first("line").alias("line"),
            )
            .filter(self._takes_part(F.col("line")))
        )
        banding = banding_with_rows(self.band_rows, self.threshold, self.recall)
        id_cols = [*_KEY_COLUMNS, "doc_id", "line_no", "copies"]
        bucketed = char_shingles.band_buckets(
            distinct_lines, id_cols, self.shingle, banding
        )
        return bucketed.drop(*_KEY_COLUMNS).withColumn(
            "node", F.monotonically_increasing_id()
        )

    def _takes_part(self, line: Column) -> Column:
        return F.substring(line, max(self.min_chars, 1), 1) != ""

    def _roots(
        self, buckets: DataFrame, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Find the same connected components as verifying all pairs per bucket, at lower cost.

        Each member is first verified against its bucket's pivot, a high-frequency line, which
        merges a group of near duplicates in linear time. Only pairs still in different components
        can change the result, and those are checked next, so the choice of pivot has no effect on it.
        """
        non_pivots = members.filter("node != other")
        hot_pivots = Crowds.among(buckets, "other", "members")
        roots = find_roots(
            self._verified(
                non_pivots.select("node", "other").distinct(), texts, hot_pivots
            )
        )

        member_roots = non_pivots.join(small_or_shuffled(roots), "node", "left")
        member_roots = member_roots.select(
            "bucket", "node", F.coalesce("root", "node").alias("root")
        )
        unresolved = store(
            _filter_multi_component_buckets(member_roots), "line-leftovers"
        )
        if unresolved.isEmpty():
            return roots
        texts = texts.join(small_or_shuffled(unresolved.select("node")), "node", "semi")
        candidate_pairs = store(
            self._plausible_bridges(unresolved, texts), "line-pairs"
        )
        if candidate_pairs.isEmpty():
            return roots
        edges = self._verified(candidate_pairs, texts, _find_hot_nodes(candidate_pairs))
        return merge_components(roots, edges.select("root", "other_root"))

    def _plausible_bridges(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a bucket and pass the parity bitmap filter."""
        bitmaps = char_shingles.parity_bitmaps(
            texts.repartition("node"), ["node"], self.shingle
        )
        node_buckets = unresolved.groupBy("node").agg(
            F.collect_list("bucket").alias("buckets")
        )
        with_bitmaps = store(
            unresolved.join(bitmaps.join(node_buckets, "node"), "node"), "line-parities"
        )
        outside_main = with_bitmaps.filter("root != main_root")
        left = tile_join_side(
            outside_main, "strays", "members", "node", self.tile_lines
        ).alias("stray")
        right = tile_join_side(
            with_bitmaps, "members", "strays", "node", self.tile_lines
        ).alias("rival")

        hamming_distance = sum(
            F.expr(f"bit_count(stray.{word} ^ rival.{word})") for word in PARITY_WORDS
        )
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        within_bound = hamming_distance <= F.ceil(
            F.expr("stray.size + rival.size") * max_diff_ratio
        )
        is_cross_component = F.expr(
            "rival.root = rival.main_root OR rival.root < stray.root"
        )
        is_first_shared_bucket = F.expr(
            "stray.bucket <= array_min(array_intersect(stray.buckets, rival.buckets))"
        )
        tile_keys = ("bucket", "strays_block", "members_block")
        same_tile = [F.expr(f"stray.{key} = rival.{key}") for key in tile_keys]
        pairs = left.join(
            right,
            [*same_tile, within_bound, is_cross_component, is_first_shared_bucket],
        )
        endpoints = pairs.select("stray.node", "stray.root", "rival.node", "rival.root")
        return endpoints.toDF("node", "root", "other", "other_root")

    def _verified(
        self, pairs: DataFrame, texts: DataFrame, hot_keys: Crowds
    ) -> DataFrame:
        """Keep the ``node``/``other`` pairs whose exact Jaccard similarity meets the threshold."""
        line_cols = ("line", "other_line")
        with_other = hot_keys.join(
            pairs, texts.toDF("other", "other_line"), "other", by="node"
        )
        hashed = (
            hot_keys.join(with_other, texts, "node", by="other")
            .withColumns(
                {name: shingle_hashes(F.col(name), self.shingle) for name in line_cols}
            )
            .withColumn("shared", F.size(F.array_intersect(*line_cols)))
        )

        def reaches_threshold(union_size: Column) -> Column:
            return F.col("shared") / union_size >= self.threshold

        # Counting duplicate shingles overestimates the union, so most matches can skip array_union.
        max_union_size = F.size("line") + F.size("other_line") - F.col("shared")
        is_similar = reaches_threshold(max_union_size) | reaches_threshold(
            F.size(F.array_union(*line_cols))
        )
        compared = select_with_pushdown_barrier(
            hashed, pairs.columns, {"similar": is_similar}
        )
        return compared.filter("similar").drop("similar")


def _trim_line(line: Column) -> Column:
    """Trim only if the first or last byte may be whitespace, since trimming scans the whole line."""
    first_byte, last_byte = (
        F.substring(line.cast("binary"), pos, 1) for pos in (1, -1)
    )
    return F.when(
        F.least(first_byte, last_byte) <= b" ", F.btrim(line, F.lit(_WHITESPACE))
    ).otherwise(line)


def _group_lines_by_document(positions: DataFrame, output_col: str) -> DataFrame:
    """Collect ``line_no`` values per ``doc_id``, broadcasting the result if it is small enough."""
    grouped = (
        positions.select("doc_id", "line_no").repartition("doc_id").groupBy("doc_id")
    )
    lines_by_doc = store(
        grouped.agg(F.collect_list("line_no").alias(output_col)), "line-lists"
    )
    estimated_rows = lines_by_doc.agg(
        F.sum(1 + F.size(output_col) / _NUMBERS_PER_ROW)
    ).first()[0]
    return broadcast_if_small(lines_by_doc, int(estimated_rows or 0))


def _join_line_text(positions: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``line`` text to each position, splitting only the referenced documents."""

    def extract_lines(lines: Column) -> Column:
        def with_line(position: Column) -> Column:
            return position.withField("line", _trim_line(lines[position["line_no"]]))

        return F.transform("wanted", with_line)

    position_list = F.collect_list(F.struct("node", "line_no")).alias("wanted")
    lines_by_doc = store(positions.groupBy("doc_id").agg(position_list), "wanted-lines")
    lines_by_doc = broadcast_if_small(
        lines_by_doc, lines_by_doc.agg(F.sum(F.size("wanted"))).first()[0] or 0
    )
    matched_docs = docs.select("doc_id", "text").join(lines_by_doc, "doc_id")
    return matched_docs.select(
        "doc_id", F.inline(let(F.split("text", "\n"), extract_lines))
    )


def _find_shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the buckets with multiple ``members`` and their member rows; ``other`` is the pivot."""
    log_frequency = F.least(
        F.floor(F.log2("copies")), F.lit((1 << 63 - _NODE_BITS) - 1)
    )
    pivot_priority = (
        F.shiftleft(log_frequency, _NODE_BITS).bitwiseOR(F.col("node")).alias("claim")
    )
    members = nodes.select("node", pivot_priority, "buckets").withColumn(
        "bucket", F.explode("buckets")
    )
    pivot = F.max("claim").bitwiseAND((1 << _NODE_BITS) - 1).alias("other")
    buckets = members.groupBy("bucket").agg(pivot, F.count("*").alias("members"))
    buckets = store(buckets.filter("members > 1"), "shared-buckets")
    members = join_narrow(members, buckets, "bucket", "members", by="node")
    return buckets, store(members.select("bucket", "node", "other"), "line-buckets")


def _find_hot_nodes(pairs: DataFrame) -> Crowds:
    """Find the nodes that appear in a large fraction of the materialized pairs."""
    endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
    return Crowds.among(
        endpoints.groupBy("node").count(), "node", "count", 2 * pairs.count()
    )


def _filter_multi_component_buckets(member_roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``main_root`` is the root of the bucket's largest component, ``members`` is the bucket's row
    count, and ``strays`` is the number of rows outside that component.
    """
    component_sizes = member_roots.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        F.max_by("root", "count").alias("main_root"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    bucket_stats = store(bucket_stats.filter("strays > 0"), "divided-buckets")
    return join_narrow(member_roots, bucket_stats, "bucket", "members", by="node")
