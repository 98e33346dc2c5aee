"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given one auxiliary gamma variable per restaurant, its dishes are independent. The c customers of a
dish then occupy t tables with probability proportional to S(c, t) * rate ** t, where S are the
generalised Stirling numbers of the discount (Teh 2006; Buntine and Hutter 2012).
"""

import numpy as np

# The distribution is computed exactly up to this many customers, and approximated above it.
MAX_EXACT_CUSTOMERS = 256
_BISECTION_STEPS = 50


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for every dish, given its customer count."""
    tables = np.minimum(customers, 1)
    log_rates = np.log(np.maximum(rates, 1e-300))
    log_stirling = log_stirling_numbers(
        discount, min(customers.max(initial=1), MAX_EXACT_CUSTOMERS)
    )
    exact_dishes = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_dishes = exact_dishes[np.argsort(customers[exact_dishes], kind="stable")]
    counts, group_starts = np.unique(customers[exact_dishes], return_index=True)
    for count, dishes in zip(counts, np.split(exact_dishes, group_starts[1:])):
        logits = log_stirling[count, 1 : count + 1] + np.outer(
            log_rates[dishes], np.arange(count)
        )
        tables[dishes] = 1 + (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    tables[use_approx] = _sample_table_counts_approx(
        customers[use_approx], np.exp(log_rates[use_approx]), discount, rng
    )
    return tables


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate ``log S(c, t)``, the log total weight of all seatings of c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for c in range(max_customers):
        log_join_weights = np.log(c - discount * np.arange(1, c + 1))
        existing_table_term = log_stirling[c, 1 : c + 1] + log_join_weights
        log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
            log_stirling[c, :c], existing_table_term
        )
        log_stirling[c + 1, c + 1] = 0
    return log_stirling


def _sample_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample from a binomial with the saddle-point mean and variance, for large customer counts.

    The weights are the coefficients of exp(rate * (1 - gap ** discount) / discount) in 1 - gap.
    """
    low = np.full(len(customers), -600.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        exceeds_target = np.log(rates * -np.expm1(mid)) + (discount - 1) * mid > np.log(
            customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    gap = np.exp(low)
    mean = rates * (1 - gap**discount) / discount
    variance = mean - customers * gap / (gap + (1 - discount) * (1 - gap))
    trials = np.maximum(
        np.rint(mean / np.clip(1 - variance / mean, 1e-6, 1)), np.ceil(mean)
    )
    return np.minimum(
        1 + rng.binomial(trials.astype(np.int64), mean / trials), customers
    )
