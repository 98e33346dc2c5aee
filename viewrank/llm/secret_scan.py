"""Detect credentials in text using known patterns and randomness tests.

Every long token is tested for randomness in its inferred encoding. Its p-value is the probability
that a synthetic ordinary identifier of similar length looks at least as random. The
Benjamini-Hochberg procedure then runs over the distinct tokens of the corpus to set a threshold per
stratum (encoding and length bucket): a short token is weak evidence, and gets a stricter threshold
when many tokens in its stratum are ordinary.
"""

import bisect
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm import randomness
from viewrank.llm.frames import store
from viewrank.llm.shipping import ship_package

# Known secret formats: a regex and the minimum length of its last capture group.
SECRET_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")
# Lower bound of each length bucket. Tokens below the first bound are too short to test.
LENGTH_CLASSES = (20, 24, 32, 48, 64, 128)

_TOKEN_PATTERN = rf"([A-Za-z0-9+/_-]{{{LENGTH_CLASSES[0]},}})={{0,2}}"
_WORD_OR_NUMBER_PATTERN = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
_NUM_NULL_SAMPLES = 1999
# A token's length is rounded down to one of these to select its null distribution. Longer samples
# would change no result: a token that looks random at the last length passes any corpus's threshold.
_NULL_SAMPLE_LENGTHS = (20, 24, 32, 40, 48, 64, 96, 128, 192, 256, 512)
# Fewer than one random token in ten thousand has a deviation score above this.
_MAX_DEVIATION = 22.0
_FINDING_FIELDS = {
    "start": "long",
    "rank": "long",
    "end": "long",
    "stratum": "string",
    "p": "double",
    "token_hash": "long",
}
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id`` and its secret ``spans`` as (``kind``, ``start``, ``end``).

    A span covers a whole match, in zero-based code point offsets with an exclusive end. Spans are
    sorted by start, then in ``SECRET_KINDS`` order, and different kinds may overlap. Null and empty
    texts have none. IDs are passed through and may be null or duplicated; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    fields = [
        (name, _ARROW_TYPES[type_name]) for name, type_name in _FINDING_FIELDS.items()
    ]

    @F.arrow_udf(f"array<struct<{', '.join(map(' '.join, _FINDING_FIELDS.items()))}>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        py_texts = (text.as_py() or "" for text in texts)
        findings = [
            [*_match_secret_patterns(text), *_score_tokens(text)] for text in py_texts
        ]
        return pa.array(findings, pa.list_(pa.struct(fields)))

    scanned = store(
        docs.select("doc_id", scan_texts("text").alias("findings")), "findings"
    )
    thresholds = _compute_fdr_thresholds(
        scanned.select(F.inline("findings")).dropna(), false_discovery_rate
    )

    def is_secret(finding: Column) -> Column:
        significant = (
            (finding["stratum"] == stratum) & (finding["p"] <= max_p)
            for stratum, max_p in thresholds
        )
        return F.array_contains(
            F.array(finding["stratum"].isNull(), *significant), True
        )

    def to_span(finding: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[finding["rank"].cast("int")].alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    spans = F.transform(F.sort_array(F.filter("findings", is_secret)), to_span)
    return scanned.select("doc_id", spans.alias("spans"))


def _compute_fdr_thresholds(
    scored_tokens: DataFrame, fdr: float
) -> list[tuple[str, float]]:
    """Return the largest significant p-value under Benjamini-Hochberg for each stratum with one.

    Tokens are deduplicated so that each counts as one hypothesis. P-values come from a fixed set of
    null samples, so their histogram has a bounded size.
    """
    by_stratum = Window.partitionBy("stratum")
    cum_fraction = F.sum("count").over(by_stratum.orderBy("p")) / F.sum("count").over(
        by_stratum
    )
    tokens = scored_tokens.select("stratum", "p", "token_hash").distinct()
    histogram = (
        tokens.groupBy("stratum", "p").count().withColumn("allowed", fdr * cum_fraction)
    )
    return (
        histogram.filter("p <= allowed AND p < 1").groupBy("stratum").max("p").collect()
    )


def _match_secret_patterns(text: str) -> Iterator[tuple]:
    for rank, (pattern, min_length) in enumerate(SECRET_PATTERNS.values()):
        for match in re.finditer(pattern, text):
            if len(match.groups()[-1]) >= min_length:
                yield match.start(), rank, match.end(), None, None, None


def _score_tokens(text: str) -> Iterator[tuple]:
    """Yield each long token's span, stratum, p-value and hash, skipping plain words and numbers."""
    for match in re.finditer(_TOKEN_PATTERN, text):
        token = match[1]
        if re.fullmatch(_WORD_OR_NUMBER_PATTERN, token):
            continue
        encoding = randomness.infer_encoding(token)
        stratum = f"{encoding}/{_floor_to_step(len(token), LENGTH_CLASSES)}"
        stats = randomness.run_randomness_tests(
            randomness.encode_token(token, encoding), encoding
        )
        deviation = stats.departure()[0]
        p = _p_value(encoding, len(token), deviation)
        token_hash = xxhash.xxh64_intdigest(token.encode()) - 2**63
        yield match.start(), SECRET_KINDS.index(
            "random"
        ), match.end(), stratum, p, token_hash


def _p_value(encoding: str, length: int, deviation: float) -> float:
    if deviation > _MAX_DEVIATION:
        return 1.0
    return _get_null_distribution(
        encoding, _floor_to_step(length, _NULL_SAMPLE_LENGTHS)
    ).p_value(deviation)


@cache
def _get_null_distribution(encoding: str, length: int) -> randomness.NullDistribution:
    """Estimate the null distribution on first use. Seeding makes it identical in every process."""
    return randomness.estimate_null_distribution(encoding, length, _NUM_NULL_SAMPLES)


def _floor_to_step(length: int, steps: tuple[int, ...]) -> int:
    return steps[bisect.bisect(steps, length) - 1]
