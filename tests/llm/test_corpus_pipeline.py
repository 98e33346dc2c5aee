"""Tests that the pipeline removes defects injected into a synthetic corpus and keeps the rest."""

import random

import corpus_pipeline
from tests.helpers import assert_rows_equal, append_parquet_file, collect_rows
from tests.llm.corpus import random_text, replace_random_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "leaks string, lines_removed string, size string"
)


def write_tables(
    at, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, None, len(text) if text else None, *"abc")
        for doc_id, text in texts
    ]
    append_parquet_file(at("documents.parquet"), rows, DOCUMENTS_SCHEMA)
    append_parquet_file(at("labels.parquet"), labels, "doc_id bigint, quality int")
    append_parquet_file(
        at("benchmark.parquet"), benchmark_items, "item_id bigint, text string"
    )
    return at("")


def test_each_stage_removes_its_injected_defects(spark, at):
    rng = random.Random(15)
    clean_docs = {
        doc_id: f"{random_text(rng, 60)}\n{random_text(rng, 60)}"
        for doc_id in range(40)
    }
    clean_docs[40] = random_text(rng, 30_000)
    low_quality_docs = {
        doc_id: random_text(rng, 120).replace(" ", " | ") for doc_id in range(100, 130)
    } | {130: None}
    benchmark_text = random_text(rng, 20)
    unique_line = random_text(rng, 100)
    injected_docs = {
        200: clean_docs[0],
        201: f"{replace_random_words(rng, clean_docs[1].splitlines()[0], 1)}\n{unique_line}",
        202: replace_random_words(rng, clean_docs[2].replace("\n", " "), 1),
        203: f"{random_text(rng, 100)} {benchmark_text}",
    }
    texts = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (3, clean_docs[3]),
        (None, random_text(rng, 120)),
    ]
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *low_quality_docs]
        if doc_id % 4 or doc_id == 40
    ]

    corpus_df = corpus_pipeline.run(
        spark, write_tables(at, texts, labels, [(1, benchmark_text), (None, None)])
    )
    expected_docs = clean_docs | {201: unique_line}
    expected = [
        (doc_id, text, None, None, len(text), *"abc", 0)
        for doc_id, text in expected_docs.items()
    ]
    assert_rows_equal(corpus_df.drop("progress", "position"), expected)
    assert sorted(collect_rows(corpus_df.select("position"))) == [
        (n + 1,) for n in range(len(expected_docs))
    ]


def test_empty_input_produces_empty_corpus(spark, at):
    assert_rows_equal(corpus_pipeline.run(spark, write_tables(at, [], [], [])), [])
