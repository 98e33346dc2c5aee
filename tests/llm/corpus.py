"""Synthetic documents and pure-Python reference implementations shared across tests."""

import random
import re
from itertools import combinations

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Texts that every operator must handle: null, blank, very short, non-BMP and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "\ufeffnul \0 and astral \U0001f600\U0001f600 é\u00a0x",
    "echo " * 20_000,
    "x" * 100_000,
]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_grams(text: str | None, n: int = 5) -> set[tuple]:
    tokens = words((text or "").lower())
    return {
        tuple(tokens[start : start + n]) for start in range(max(len(tokens) - n, 0) + 1)
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_similar_pairs(sets: dict, threshold: float) -> list[tuple]:
    """Return all key pairs, smaller key first, with Jaccard similarity of at least ``threshold``."""
    pairs = combinations(sorted(sets), 2)
    return [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= threshold]


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_docs_df(spark, texts):
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3, "doc_id")


def with_extra_columns(df, *names: str):
    """Add columns, each set to its own name, to test for collisions with an operator's columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
