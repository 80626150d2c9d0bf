"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables per dish. All
customers of a dish are therefore resampled in one step, by drawing its table count conditioned on
the rest of the restaurant. The total weight of all arrangements of c customers at t tables is the
generalised Stirling number S(c, t) (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney",
2006).
"""

import math

import numpy as np

from beatledger.llm.arrays import lengths_to_offsets, segment_ids, ranges

# Stirling numbers are precomputed up to this many customers and approximated asymptotically beyond.
_STIRLING_TABLE_SIZE = 512
# Approximate maximum number of candidate table counts evaluated per draw.
_MAX_CANDIDATES = 48


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at x + 3, where it is accurate to 7 digits."""
    shifted = x + 3.0
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + (1 / 12 - 1 / (360 * shifted * shifted)) / shifted
    )
    return series + math.log(2 * math.pi) / 2 - np.log(x * (x + 1.0) * (x + 2.0))


class PitmanYor:
    """A sampler for restaurants that share a discount between 0 and 1 and a positive strength.

    With ``exact``, large Stirling numbers are also computed by recurrence, which takes time
    quadratic in the largest customer count of any dish.
    """

    def __init__(self, discount: float, strength: float, exact: bool = False):
        self.discount = discount
        self.strength = strength
        self._exact = exact
        self._stirling = lookup = np.full(
            (_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1), -np.inf
        )
        lookup[0, 0] = lookup[1, 1] = 0
        for n in range(1, _STIRLING_TABLE_SIZE):
            tables = np.arange(1, n + 1)
            existing_table_term = lookup[n, tables] + np.log(n - discount * tables)
            lookup[n + 1, tables] = np.logaddexp(
                existing_table_term, lookup[n, tables - 1]
            )
            lookup[n + 1, n + 1] = 0
        self._saddles = -np.geomspace(25 / (1 - discount), 1e-9, 4000)
        self._tables_per_customer = 1 / self._tilted(self._saddles)[2]

    def _tilted(self, saddles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return z = 1 - exp(saddle), the one-table series 1 - (1 - z)^d, and mean table size."""
        z = -np.expm1(saddles)
        series = -np.expm1(self.discount * saddles)
        return (
            z,
            series,
            self.discount * z * np.exp((self.discount - 1) * saddles) / series,
        )

    def _log_stirling_asymptotic(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Approximate log S(c, t) from the saddle point of the series' t-th power.

        With few tables, use the approximation for a single dominant table if it is larger.
        """
        d = self.discount
        saddles = np.interp(
            tables / customers, self._tables_per_customer, self._saddles
        )
        z, series, mean = self._tilted(saddles)
        one_minus_z = np.exp(saddles)
        scaled_variance = (
            2
            * math.pi
            * tables
            * mean
            * np.maximum(one_minus_z * (1 - mean) + (1 - d) * z, 0)
        )
        log_width = (np.log(one_minus_z + scaled_variance) - saddles) / 2
        saddle_approx = tables * np.log(series) - customers * np.log(z) - log_width
        tail_approx = (
            np.log(tables * d) - (1 + d) * np.log(customers) - math.lgamma(1 - d)
        )
        log_coefficient = np.where(
            tables < customers**d / 2,
            np.maximum(saddle_approx, tail_approx),
            saddle_approx,
        )
        log_factorial_ratio = _log_gamma(customers + 1) - _log_gamma(tables + 1)
        return log_coefficient + log_factorial_ratio - tables * math.log(d)

    def _log_stirling_exact(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        log_values = np.empty(len(customers))
        row = self._stirling[_STIRLING_TABLE_SIZE]
        n = _STIRLING_TABLE_SIZE
        for target in np.unique(customers):
            for n in range(n, target):
                existing_table_term = row + np.log(
                    n - self.discount * np.arange(len(row))
                )
                row = np.logaddexp(
                    np.append(existing_table_term, -np.inf), np.insert(row, 0, -np.inf)
                )
            log_values[customers == target], n = (
                row[tables[customers == target]],
                target,
            )
        return log_values

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        log_values = self._stirling[
            np.minimum(customers, _STIRLING_TABLE_SIZE),
            np.minimum(tables, _STIRLING_TABLE_SIZE),
        ]
        large_indices = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
        fallback = (
            self._log_stirling_exact if self._exact else self._log_stirling_asymptotic
        )
        log_values[large_indices] = fallback(
            customers[large_indices], tables[large_indices]
        )
        return log_values

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        other_tables: np.ndarray,
        parent_prob: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample each dish's table count, given the other tables and its parent probability.

        Dishes with many customers are sampled coarse to fine: first among every k-th count from the
        current one, then with smaller strides in a randomly placed window around the result. Each
        draw is a Gibbs step, and the number of draws is logarithmic in the customer count.
        """
        tables = tables.copy()
        strides = -(-customers // _MAX_CANDIDATES)
        active = np.arange(len(tables))
        is_first_draw = True
        while len(active):
            current = tables[active]
            stride = strides[active]
            n_customers = customers[active]
            n_below = (current - 1) // stride
            n_above = (n_customers - current) // stride
            if not is_first_draw:
                window_offset = rng.integers(_MAX_CANDIDATES, size=len(active))
                n_below = np.minimum(n_below, window_offset)
                n_above = np.minimum(n_above, _MAX_CANDIDATES - 1 - window_offset)
            n_candidates = n_below + 1 + n_above
            dish_ids = segment_ids(n_candidates)
            starts = lengths_to_offsets(n_candidates)[:-1]
            candidates = current[dish_ids] + stride[dish_ids] * ranges(
                -n_below, n_candidates
            )
            gumbel_scores = (
                self.log_stirling(n_customers[dish_ids], candidates)
                + _log_gamma(
                    (self.strength / self.discount + other_tables[active])[dish_ids]
                    + candidates
                )
                + candidates * np.log(self.discount * parent_prob[active])[dish_ids]
                - np.log(rng.standard_exponential(len(candidates)))
            )
            is_selected = (
                gumbel_scores == np.maximum.reduceat(gumbel_scores, starts)[dish_ids]
            )
            tables[active] = np.maximum.reduceat(candidates * is_selected, starts)
            strides[active] = -(-4 * stride // _MAX_CANDIDATES)
            active, is_first_draw = active[stride > 1], False
        return tables

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )
