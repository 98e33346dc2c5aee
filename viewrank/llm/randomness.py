"""Statistical randomness tests for detecting machine-generated keys (Knuth, TAOCP 3.3.2)."""

import string
from typing import NamedTuple

import numpy as np

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
# The character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_UPPER, _LOWER, _DIGITS),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "-_"),
}
# Letters by frequency in English, digits by frequency in numbers (both descending), then separators.
_CHARS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz" + _DIGITS + "/-_+"
# Probability that a synthetic identifier keeps its character class instead of resampling it.
_STICKINESS = 0.75
# Strength of each sampling bias, from identifier-like (1) to uniformly random (0).
_BIAS_STRENGTHS = np.linspace(1, 0, 6)
# Estimates from only a few weighted samples are noisy, so pool the most random-looking ones.
_POOLED = 50


class RandomnessStats(NamedTuple):
    """Three test statistics per token, each approximately standard normal for random tokens."""

    chi_squared: np.ndarray
    runs: np.ndarray
    serial_correlation: np.ndarray

    def departure(self) -> np.ndarray:
        """Score the deviation from randomness: uneven counts, too few runs and any correlation."""
        nonuniformity = np.maximum(self.chi_squared, 0)
        run_deficit = np.minimum(self.runs, 0)
        return nonuniformity**2 + run_deficit**2 + self.serial_correlation**2


class NullDistribution(NamedTuple):
    """Empirical CDF for ordinary identifiers: ascending ``departures``, cumulative ``chances``."""

    departures: np.ndarray
    chances: np.ndarray

    def p_value(self, deviation: float) -> float:
        """Return the probability that an identifier looks as random, rounded up to the next sample."""
        index = max(np.searchsorted(self.departures, deviation, "right"), _POOLED)
        return float(self.chances[min(index, len(self.chances) - 1)])


def infer_encoding(token: str) -> str:
    """Return the smallest encoding that covers the most distinct characters of the token."""
    chars = set(token)
    return min(ENCODINGS, key=lambda name: len(chars.difference(*ENCODINGS[name])))


def encode_token(token: str, encoding: str) -> np.ndarray:
    """Encode the token as one row of alphabet indices, skipping characters outside the alphabet."""
    indices = np.array(list(map("".join(ENCODINGS[encoding]).find, token)))
    return indices[None, indices >= 0]


def run_randomness_tests(symbols: np.ndarray, encoding: str) -> RandomnessStats:
    """Test each row of symbols against independent, uniform draws from the encoding's alphabet."""
    class_sizes = np.array([len(chars) for chars in ENCODINGS[encoding]])
    alphabet_size, (num_rows, length) = class_sizes.sum(), symbols.shape

    bin_ids = (np.arange(num_rows)[:, None] * alphabet_size + symbols).ravel()
    counts = np.bincount(bin_ids, minlength=num_rows * alphabet_size).reshape(
        num_rows, alphabet_size
    )
    chi_squared = (counts**2).sum(axis=1) * alphabet_size / length - length
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty 1931).
    cbrt_var = 2 / (9 * (alphabet_size - 1))
    uniformity = (np.cbrt(chi_squared / (alphabet_size - 1)) - 1 + cbrt_var) / np.sqrt(
        cbrt_var
    )

    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    p_same_pair, p_same_triple = (
        ((class_sizes / alphabet_size) ** power).sum() for power in (2, 3)
    )
    class_changes = (classes[:, 1:] != classes[:, :-1]).sum(axis=1)
    variance = (length - 1) * p_same_pair * (1 - p_same_pair)
    variance += 2 * (length - 2) * (p_same_triple - p_same_pair**2)
    runs = (class_changes - (length - 1) * (1 - p_same_pair)) / np.sqrt(variance)

    standardized = (symbols - (alphabet_size - 1) / 2) / np.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    serial_corr = (standardized[:, 1:] * standardized[:, :-1]).sum(axis=1) / np.sqrt(
        length - 1
    )
    return RandomnessStats(uniformity, runs, serial_corr)


def estimate_null_distribution(
    encoding: str, length: int, num_samples: int
) -> NullDistribution:
    """Estimate the null distribution of deviation scores from synthetic ordinary identifiers.

    Direct sampling cannot resolve probabilities below ``1 / num_samples``. Instead, draw that many
    samples at each bias strength, down to uniform noise, and weight each by its likelihood ratio of
    the identifier model to the proposal mixture (importance sampling; Owen and Zhou 2000).
    """
    rng = np.random.default_rng(length)
    deviations, log_weights = [], []
    for stickiness_level in range(len(_BIAS_STRENGTHS)):
        skew_levels = np.arange(num_samples) % len(_BIAS_STRENGTHS)
        symbols = sample_null_identifiers(
            encoding, length, stickiness_level, skew_levels, rng
        )
        deviations.append(run_randomness_tests(symbols, encoding).departure())
        log_weights.append(_log_likelihood_ratios(symbols, encoding))
    deviations = np.concatenate(deviations)
    log_weights = np.concatenate(log_weights)
    order = np.argsort(deviations, kind="stable")
    log_cum_weights = np.logaddexp.accumulate(log_weights[order])
    return NullDistribution(
        deviations[order], np.exp(log_cum_weights - log_cum_weights[-1])
    )


def sample_null_identifiers(
    encoding: str,
    length: int,
    stickiness_level: int,
    skew_levels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one synthetic identifier, as a row of symbols, per entry of ``skew_levels``.

    Samples tend to stay in one character class (``stickiness_level``) and favour its frequent
    characters (``skew_levels``). Both index ``_BIAS_STRENGTHS``; 0 models an ordinary identifier.
    """
    sizes = np.array([len(chars) for chars in ENCODINGS[encoding]])
    shape = len(skew_levels), length
    classes = rng.choice(len(sizes), shape, p=sizes / sizes.sum())
    keeps_class = rng.random(shape) < _STICKINESS * _BIAS_STRENGTHS[stickiness_level]
    last_resampled = np.maximum.accumulate(
        np.where(keeps_class, 0, np.arange(length)), axis=1
    )
    classes = np.take_along_axis(classes, last_resampled, axis=1)

    symbols = np.zeros(shape, np.int64)
    for class_id, chars in enumerate(ENCODINGS[encoding]):
        for level, probs in enumerate(_symbol_probabilities(chars)):
            mask = (classes == class_id) & (skew_levels == level)[:, None]
            symbols[mask] = sizes[:class_id].sum() + rng.choice(
                len(chars), mask.sum(), p=probs
            )
    return symbols


def _symbol_probabilities(chars: str) -> np.ndarray:
    """Return the probability of each character in a class, with one row per bias strength."""
    ranks = np.argsort(
        np.argsort([_CHARS_BY_FREQUENCY.index(c.lower()) for c in chars])
    )
    weights = (ranks + 2.0) ** -_BIAS_STRENGTHS[:, None]
    return weights / weights.sum(axis=1, keepdims=True)


def _log_likelihood_ratios(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Return each row's log ratio of its full-bias likelihood to the sum over all bias strengths."""
    sizes = np.array([len(chars) for chars in ENCODINGS[encoding]])
    classes = np.repeat(np.arange(len(sizes)), sizes)[symbols]
    stay_probs = _STICKINESS * _BIAS_STRENGTHS[:, None, None]
    transitions = (
        stay_probs * np.eye(len(sizes)) + (1 - stay_probs) * sizes / sizes.sum()
    )
    factors = (
        (
            transitions.reshape(len(stay_probs), -1),
            classes[:, :-1] * len(sizes) + classes[:, 1:],
        ),
        (
            np.hstack([_symbol_probabilities(chars) for chars in ENCODINGS[encoding]]),
            symbols,
        ),
    )
    log_ratios = np.zeros(len(symbols))
    for probs, events in factors:
        log_likelihoods = np.array(
            [log_probs[events].sum(axis=1) for log_probs in np.log(probs)]
        )
        log_ratios += log_likelihoods[0] - np.logaddexp.reduce(log_likelihoods)
    return log_ratios
