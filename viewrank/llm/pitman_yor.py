"""Score texts with a hierarchical Pitman-Yor bigram model of the whole corpus (Teh 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each table contributes one customer to a parent restaurant shared by all
contexts, whose base distribution is uniform over the vocabulary plus one unknown word. A blocked
Gibbs sampler alternates between resampling the contexts in the cells of a :class:`Grid` and the
parent in its margins. Only a few totals are collected per sweep, and the vocabulary is neither
truncated nor broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm import tokens
from viewrank.llm.bigram_grid import Grid, decode_routes, scatter_add
from viewrank.llm.packets import (
    Inbox,
    aggregate_sums,
    map_by_address,
    materialize_packets,
    filter_by_kind,
    make_packet,
)
from viewrank.llm.seating import sample_table_counts

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Fixed-point unit for log probabilities. Integer encoding keeps sums exact and packets small.
_LOG_UNIT = 2.0**-20


class _ParentTotals(NamedTuple):
    """Customer and table totals of the parent restaurant after one sweep."""

    customers: float
    tables: float


@dataclass(frozen=True)
class PitmanYorScorer:
    """Averages predictions over ``samples`` Gibbs sweeps after discarding ``burn_in`` sweeps.

    All restaurants share the same ``strength``. Each level's discount is estimated from the number
    of its entries that occur once and twice (Ney, Essen and Kneser 1994). The grid has one cell per
    ``cell_bytes`` of text.
    """

    strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    cell_bytes: int = 16 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.strength <= 0 or self.burn_in < 1 or self.samples < 1:
            raise ValueError("strength, burn_in and samples must be positive")

    def score(self, docs: DataFrame, learn_from: Column) -> DataFrame:
        """Train on the rows where ``learn_from`` is true, then score every row.

        Each text is tokenized into words, with ASCII letters lowercased, followed by an end token.
        A null or empty text has only the end token. Each output row contains ``doc_id`` and:

        * ``held_out``: whether the row was excluded from training;
        * ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
        * ``score``, the log10 probability of the text, and the per-token ``perplexity``;
        * ``base_score``, the log10 probability under a smoothed unigram baseline.

        IDs are passed through, so they may be null or duplicated. With no training data, the
        vocabulary holds only the unknown word and all scores are 0. Results are deterministic for
        the same input files.
        """
        is_train = F.coalesce(learn_from, F.lit(False)).alias("learn")
        texts = docs.select(F.col("doc_id").cast("long"), "text", is_train)
        grid = Grid.sized_for(texts, self.cell_bytes)
        cells, margins = grid.count(texts)
        corpus_stats = aggregate_sums(margins)
        discounts = _estimate_discount(
            aggregate_sums(filter_by_kind(cells, "cell"))
        ), _estimate_discount(corpus_stats)
        sizes = corpus_stats["tokens"], corpus_stats["words"]
        sampler = _Sampler(grid, self.strength, *discounts, *sizes, self.seed)

        states, seatings, parent_totals = zip(*self._sweeps(sampler, cells, margins))
        summaries = grid.exchange([margins, *states], sampler.summarize_margin)
        predict = partial(sampler.predict_cell, parent_totals)
        predictions = grid.exchange(
            [filter_by_kind(cells, "cell"), summaries, *seatings], predict
        )
        scores = map_by_address(
            [filter_by_kind(cells, "uses"), predictions],
            sampler.score_chunk,
            _SCORES_SCHEMA,
            grid.cells,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _sweeps(
        self, sampler: "_Sampler", cells: DataFrame, margins: DataFrame
    ) -> Iterator[tuple]:
        """Run the chain and yield each sample's margin states, cell seatings and parent totals."""
        movable_bigrams = filter_by_kind(cells, "movable")
        table_count_dfs = []
        seating = None
        exchange = sampler.grid.exchange
        for sweep in range(self.burn_in + self.samples):
            margin_samples = materialize_packets(
                exchange(
                    [margins, *table_count_dfs], partial(sampler.reseat_margin, sweep)
                )
            )
            totals = aggregate_sums(margin_samples)
            if sweep >= self.burn_in:
                parent = _ParentTotals(totals["customers"], totals["tables"])
                yield filter_by_kind(margin_samples, "state"), seating, parent
            if sweep + 1 < self.burn_in + self.samples:
                sampler = sampler.after(totals)
                packet_dfs = [
                    movable_bigrams,
                    filter_by_kind(margin_samples, "weights"),
                ]
                cell_samples = materialize_packets(
                    exchange(packet_dfs, partial(sampler.reseat_cell, sweep))
                )
                table_count_dfs = [filter_by_kind(cell_samples, "tables")]
                seating = filter_by_kind(cell_samples, "seating")


class _Sampler(NamedTuple):
    """Executor-side sampling and scoring. Seeding by sweep and address makes retries deterministic."""

    grid: Grid
    strength: float
    discount: float
    parent_discount: float
    train_tokens: float
    vocabulary: float
    seed: int
    parent_tables: float = 0.0
    parent_weight: float = 0.0

    def after(self, totals: dict[str, float]) -> "_Sampler":
        """Return a copy of the sampler updated with the resampled parent's totals."""
        return self._replace(
            parent_tables=totals["tables"], parent_weight=totals["weight"]
        )

    def reseat_margin(self, sweep: int, margin: int, inbox: Inbox) -> Iterator[dict]:
        """Sum the cells' table counts and sample weights that make bigrams conditionally independent.

        A context's weight is its auxiliary gamma variable. A word's weight is its unnormalized
        probability in the parent restaurant, after resampling its table count there.
        """
        [margin_stats], rng = inbox["margin"], self._generator(sweep, 0, margin)
        routes = decode_routes(margin_stats, movable_only=True)
        cell_tables = [packet.tables for packet in inbox["tables"]]
        child_tables = margin_stats.singles + scatter_add(
            list(routes.values()), cell_tables, len(margin_stats.counts)
        )
        if not cell_tables:
            child_tables += np.ceil(
                (margin_stats.counts - margin_stats.singles) ** self.discount
            ).astype(np.int64)

        if self.grid.holds_words(margin):
            discount = self.parent_discount
            shape = self.strength / discount + max(self.parent_tables, self.vocabulary)
            rate = (
                discount
                * self._generator(sweep, 1).gamma(shape)
                / (self.vocabulary + 1)
            )
            tables = sample_table_counts(
                child_tables, np.full(len(child_tables), rate), discount, rng
            )
            weights = rng.gamma(child_tables - discount * tables)
            sums = {
                "customers": child_tables.sum(),
                "tables": tables.sum(),
                "weight": weights.sum(),
            }
            yield make_packet(
                "state", margin, sweep, sums, values=np.stack([child_tables, tables])
            )
        else:
            weights = self.discount * rng.gamma(
                self.strength / self.discount + child_tables
            )
            yield make_packet("state", margin, sweep, values=child_tables[None])
        for cell, indices in routes.items():
            yield make_packet(
                "weights", cell, margin, weights=weights[indices].astype(np.float32)
            )

    def reseat_cell(self, sweep: int, cell: int, inbox: Inbox) -> Iterator[dict]:
        """Resample each bigram's table count and emit the totals by word and by context."""
        [bigrams], (words, contexts) = inbox["movable"], inbox["weights"]
        shape = self.strength + self.parent_discount * self.parent_tables
        base_mass = self._generator(sweep, 2).gamma(shape)
        parent_probs = words.weights.astype(float) + base_mass / (self.vocabulary + 1)
        parent_probs /= self.parent_weight + base_mass
        rates = parent_probs[bigrams.keys[0]] * contexts.weights[bigrams.keys[1]]
        tables = sample_table_counts(
            bigrams.counts, rates, self.discount, self._generator(sweep, 3, cell)
        )
        yield make_packet("seating", cell, sweep, tables=tables)
        for packet, indices in zip((words, contexts), bigrams.keys):
            table_totals = scatter_add([indices], [tables], len(packet.weights))
            yield make_packet("tables", packet.sender, cell, tables=table_totals)

    def summarize_margin(self, margin: int, inbox: Inbox) -> Iterator[dict]:
        """Send each cell the counts and per-sample states of its words or contexts."""
        [margin_stats] = inbox["margin"]
        states = np.stack([state.values for state in inbox["state"]])
        for cell, indices in decode_routes(margin_stats).items():
            summary = {
                "counts": margin_stats.counts[indices],
                "states": states[..., indices],
            }
            yield make_packet("summary", cell, margin, **summary)

    def predict_cell(
        self, parent_totals: tuple[_ParentTotals, ...], cell: int, inbox: Inbox
    ) -> Iterator[dict]:
        """Average each bigram's predictive probability and send its surprisal to the chunks using it."""
        [bigrams], (words, contexts) = inbox["cell"], inbox["summary"]
        word_idx = tokens.segment_ids(bigrams.per_word)
        context_idx = bigrams.context_of
        tables = np.minimum(bigrams.counts, 1)
        mass = np.zeros(len(bigrams.counts))
        samples = zip(parent_totals, inbox["seating"], words.states, contexts.states)
        for (
            parent,
            seating,
            (word_customers, word_tables),
            (context_tables,),
        ) in samples:
            base_mass_per_word = (
                self.strength + self.parent_discount * parent.tables
            ) / (self.vocabulary + 1)
            parent_probs = (
                word_customers - self.parent_discount * word_tables + base_mass_per_word
            )
            parent_probs /= self.strength + parent.customers
            tables[bigrams.counts > 1] = seating.tables
            mass += bigrams.counts - self.discount * tables
            backoff_mass = self.strength + self.discount * context_tables
            mass += backoff_mass[context_idx] * parent_probs[word_idx]
        probability = (
            mass / len(parent_totals) / (self.strength + contexts.counts)[context_idx]
        )
        surprisal = np.rint(-np.log10(probability) / _LOG_UNIT).astype(np.int64)
        for chunk, indices in decode_routes(bigrams).items():
            unique_words, per_word = np.unique(word_idx[indices], return_counts=True)
            word_stats = {"counts": words.counts[unique_words], "per_word": per_word}
            yield make_packet(
                "answer", chunk, cell, surprise=surprisal[indices], **word_stats
            )

    def score_chunk(self, _: int, inbox: Inbox) -> pa.Table:
        """Sum the bigram scores over the tokens of each text."""
        [occurrences], predictions = inbox["uses"], inbox["answer"]

        def sum_by_text(bigram_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                occurrences.users, np.repeat(bigram_values, occurrences.repeats)
            )

        counts = np.concatenate(
            [np.repeat(packet.counts, packet.per_word) for packet in predictions]
        )
        smoothed_tokens = self.train_tokens + BASE_SMOOTHING * (self.vocabulary + 1)
        scores = {
            "doc_id": pa.array(occurrences.doc_ids, mask=occurrences.unnamed),
            "held_out": ~occurrences.learn,
            "n_tokens": np.bincount(occurrences.users),
            "n_known": sum_by_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(occurrences.learn), int(self.train_tokens)),
            "base_score": sum_by_text(
                np.log10((counts + BASE_SMOOTHING) / smoothed_tokens)
            ),
            "score": sum_by_text(
                np.concatenate([-packet.surprise for packet in predictions])
            )
            * _LOG_UNIT,
        }
        return pa.table(scores)

    def _generator(
        self, sweep: int, stream_id: int, address: int = 0
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, stream_id, address])


def _estimate_discount(counts: dict[str, float]) -> float:
    """Estimate the discount as once / (once + 2 * twice), smoothed to lie strictly between 0 and 1."""
    return (counts["once"] + 1) / (counts["once"] + 2 * counts["twice"] + 2)
