"""Gibbs sampling of table counts in the Chinese restaurant process (CRP).

In CRP terms, a restaurant is a context, a dish is a word observed after it, and a customer is one such occurrence.
Predictions depend on the seating arrangement only through each dish's table count, so only those counts are sampled.
With discount d, strength s and parent probabilities p, a restaurant with T tables in total seats the c customers of
each dish at t tables with probability proportional to

    Gamma(s / d + T) * product over the dishes of S(c, t) * (d * p) ** t,

where the generalised Stirling number S(c, t) sums over all such arrangements. The Gamma function is the integral of
``g ** (s / d + T - 1) * exp(-g)``. The dishes are conditionally independent given the auxiliary variable g, so they can
be resampled in parallel on any number of machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, chunk_by_size, places

# Maximum customers per sampling group. Larger dishes are split into groups, each with a proportional share of the parent
# probability. This bounds the work per dish and adds at most one table per group.
ROOM = 512
_WEIGHTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LevelParams:
    """Pitman-Yor parameters shared by all contexts of the same length."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def probability(
        self,
        mass: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a word with discounted count ``mass``.

        ``customers`` and ``tables`` are the context's totals, and ``parent`` is the word's parent probability.
        """
        return (mass + (self.strength + self.discount * tables) * parent) / (
            self.strength + customers
        )

    def draw_rates(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each context's auxiliary Gamma variable given its table count, and scale it by the discount."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + tables
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t with probability proportional to ``S(customers, t) * rate ** t``."""
        log_stirling = self._log_stirling(min(ROOM, int(customers.max(initial=1))))
        num_full_groups, remainders = np.divmod(customers, ROOM)
        tables = np.minimum(remainders, 1)

        partial_group_dishes = np.flatnonzero(remainders > 1)
        for chunk in chunk_by_size(
            remainders[partial_group_dishes], _WEIGHTS_PER_BATCH
        ):
            dishes = partial_group_dishes[chunk]
            weights = _table_count_probabilities(
                log_stirling,
                remainders[dishes],
                rates[dishes] * remainders[dishes] / customers[dishes],
            )
            # Inverse CDF sampling: each dish's weights sum to 1, so dish i covers [i, i + 1) of the cumulative sum.
            sampled_indices = np.searchsorted(
                np.cumsum(weights), np.arange(len(dishes)) + rng.random(len(dishes))
            )
            tables[dishes] = np.clip(
                sampled_indices - lengths_to_offsets(remainders[dishes])[:-1] + 1,
                1,
                remainders[dishes],
            )

        full_group_dishes = np.flatnonzero(num_full_groups)
        for chunk in chunk_by_size(
            np.full(len(full_group_dishes), ROOM), _WEIGHTS_PER_BATCH
        ):
            dishes = full_group_dishes[chunk]
            weights = _table_count_probabilities(
                log_stirling,
                np.full(len(dishes), ROOM),
                rates[dishes] * ROOM / customers[dishes],
            )
            tables[dishes] += rng.multinomial(
                num_full_groups[dishes], weights.reshape(-1, ROOM)
            ) @ np.arange(1, ROOM + 1)
        return tables

    def _log_stirling(self, largest: int) -> np.ndarray:
        """Compute log S(c, t) for customer counts up to ``largest``.

        In the recurrence, each new customer either opens a table or joins an existing one, weighted by its discounted size.
        """
        log_stirling = np.full((largest + 1, largest + 1), -np.inf)
        np.fill_diagonal(log_stirling, 0)
        for count in range(1, largest):
            log_join_weights = log_stirling[count, 1 : count + 1] + np.log(
                count - self.discount * np.arange(1, count + 1)
            )
            log_stirling[count + 1, 1 : count + 1] = np.logaddexp(
                log_stirling[count, :count], log_join_weights
            )
        return log_stirling


def _table_count_probabilities(
    log_stirling: np.ndarray, customers: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return each group's distribution over table counts from 1 to ``customers``, concatenated into one array."""
    starts = lengths_to_offsets(customers)[:-1]
    tables = places(customers) + 1
    log_weights = log_stirling[
        np.repeat(customers, customers), tables
    ] + tables * np.repeat(np.log(rates), customers)
    weights = np.exp(
        log_weights - np.repeat(np.maximum.reduceat(log_weights, starts), customers)
    )
    return weights / np.repeat(np.add.reduceat(weights, starts), customers)
