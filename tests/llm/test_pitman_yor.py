"""Tests for the Pitman-Yor language model: token counts, normalization and posterior sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_extra_columns, words
from viewrank.llm import queries, seating
from viewrank.llm.pitman_yor import PitmanYorScorer

FAST_SAMPLER_PARAMS = {"burn_in": 1, "samples": 2}


def tokenize(text: str | None) -> list[str | None]:
    return [*words((text or "").encode().lower().decode()), None]


def enumerate_seatings(num_customers: int):
    """Yield the table sizes of every Chinese restaurant process seating of distinct customers."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        for table in range(len(sizes)):
            yield [size + (i == table) for i, size in enumerate(sizes)]


def test_counts_and_baseline_are_exact_with_multiple_grid_cells(spark):
    rng = random.Random(5)
    vocabulary = ["The", "the", "É", "é", *(f"w{n}" for n in range(300))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(60)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (7, texts[7]), (None, "the unnamed")]
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for (_, text), is_train in zip(rows, train_mask)
        if is_train
        for t in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def expected_row(doc_id, text, is_train):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            not is_train,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    docs_df = with_extra_columns(
        make_df(spark, rows, DOCS_SCHEMA).repartition(3, "doc_id"), "learn", "score"
    )
    scores_df = PitmanYorScorer(cell_bytes=20_000, **FAST_SAMPLER_PARAMS).score(
        docs_df, F.col("doc_id") % 4 != 0
    )
    assert_rows_equal(
        scores_df.drop("score", "perplexity"),
        map(expected_row, *zip(*rows), train_mask),
    )


def test_unseen_context_backs_off_to_parent_and_scores_are_deterministic(spark):
    train_texts = ["a b a b c", "a a a b", "a c b", "b", ""] * 4
    # An unseen context backs off to its parent, which lets us isolate single-token probabilities.
    eval_texts = [
        "",
        "?",
        "? ?",
        *(template.format(w) for w in "abc" for template in ("{}", "? {}")),
    ]
    docs_df = make_df(spark, list(enumerate(eval_texts + train_texts)), DOCS_SCHEMA)
    # The identity only holds per sample, since an average of products is not a product of averages.
    scorer = PitmanYorScorer(cell_bytes=40, burn_in=1, samples=1)

    def compute_probabilities() -> dict[str, float]:
        scores_df = scorer.score(docs_df, F.col("doc_id") >= len(eval_texts))
        held_out_rows = collect_rows(
            scores_df.filter("held_out").select("doc_id", "score")
        )
        return {eval_texts[doc_id]: 10**score for doc_id, score in held_out_rows}

    probs = compute_probabilities()
    assert probs == compute_probabilities()
    parent_oov_prob = probs["? ?"] / probs["?"]
    assert 0 < parent_oov_prob < 1 / 5
    lifts = {word: probs[word] / probs[f"? {word}"] * parent_oov_prob for word in "abc"}
    assert min(lifts["a"], lifts["b"]) > 1.05
    assert lifts["c"] == pytest.approx(1, abs=1e-4)


def test_short_text_probabilities_sum_to_approximately_one(spark):
    train_texts = ["", "", "", "a", "a"] * 60
    eval_texts = [""]
    for text in eval_texts:
        if len(words(text)) < 9:
            eval_texts += [f"{text} a", f"{text} unknown"]
    docs_df = make_df(spark, list(enumerate(eval_texts + train_texts)), DOCS_SCHEMA)
    scorer = PitmanYorScorer(strength=1.0, cell_bytes=10_000, **FAST_SAMPLER_PARAMS)
    scores_df = scorer.score(docs_df, F.col("doc_id") >= len(eval_texts)).filter(
        "held_out"
    )
    assert scores_df.agg(F.sum(F.pow(10.0, "score"))).first()[0] == pytest.approx(
        1, abs=2e-5
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample):
    held_out_df = queries.language_model_scores(spark, sample).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_untrained_model_assigns_probability_one_and_empty_input_returns_no_rows(spark):
    scorer = PitmanYorScorer(burn_in=1, samples=1)
    scores_df = scorer.score(make_df(spark, [(1, "a b")], DOCS_SCHEMA), F.lit(False))
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert_rows_equal(scorer.score(make_df(spark, [], DOCS_SCHEMA), F.lit(True)), [])


def test_sampled_table_counts_match_enumerated_distribution():
    discount, rate, num_samples = 0.6, 0.7, 200_000
    weights = Counter()
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            occupancy - discount for size in sizes for occupancy in range(1, size)
        )
        weights[len(sizes)] += rate ** len(sizes) * seating_weight
    rng = np.random.default_rng(0)
    counts_and_rates = np.full(num_samples, 6), np.full(num_samples, rate)
    histogram = Counter(seating.sample_table_counts(*counts_and_rates, discount, rng))
    for num_tables, weight in weights.items():
        assert histogram[num_tables] / num_samples == pytest.approx(
            weight / weights.total(), abs=0.004
        )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("rate", [1e-9, 0.5, 10, 100, 1e3, 1e7])
def test_sampler_approximates_exact_distribution_for_large_customer_counts(
    discount, rate
):
    num_customers, num_samples = 400, 20_000
    table_counts = np.arange(num_customers + 1)
    logits = seating.log_stirling_numbers(discount, num_customers)[
        num_customers
    ] + table_counts * np.log(rate)
    exact_pmf = np.exp(logits - np.logaddexp.reduce(logits))
    mean = exact_pmf @ table_counts
    rng = np.random.default_rng(0)
    counts_and_rates = np.full(num_samples, num_customers), np.full(num_samples, rate)
    samples = seating.sample_table_counts(*counts_and_rates, discount, rng)
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(
        np.sqrt(exact_pmf @ (table_counts - mean) ** 2), rel=0.15, abs=0.2
    )
