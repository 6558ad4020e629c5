"""Candidate generation for a block of customers in one task, using their purchases' top rules.

This module is pickled by value, so executors need numpy and pyarrow but not tillhouse itself.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AFFINITY_WEIGHT = 0.3
# Added to product order counts and customer line counts to down-weight small samples.
SHRINKAGE = 3
# Affinities are summed in fixed point so that the result does not depend on row order.
FIXED_POINT_SCALE = 10**9

# Above this many candidates per recommendation, the bounds are too loose for useful pruning.
_CANDIDATES_PER_RECOMMENDATION = 50


@dataclass(frozen=True)
class PopularityRanking:
    """Step function from popularity rank to purchase share.

    Tier ``i`` ends at rank ``last_places[i]``, and its products each have share ``shares[i]``.
    """

    shares: np.ndarray
    last_places: np.ndarray

    def scores(self, ranks: np.ndarray, affinities: np.ndarray) -> np.ndarray:
        return (
            self.shares[np.searchsorted(self.last_places, ranks)]
            + AFFINITY_WEIGHT * affinities / FIXED_POINT_SCALE
        )

    def reach(self, affinity: float, min_score: float) -> int:
        """Return the last rank at which ``affinity`` yields at least ``min_score``, or 0."""
        meets_threshold = (
            self.shares + AFFINITY_WEIGHT * affinity / FIXED_POINT_SCALE >= min_score
        )
        return self.last_places[meets_threshold].max(initial=0)


def build_shortlists(
    purchases: pa.Table, popularity: PopularityRanking, top_k: int
) -> pa.Table:
    """Return each customer's candidates as a rank (``place``) and partial affinity (``pull``).

    Each purchase lists the consequents of its top rules (``companions``) and their co-occurrence
    counts (``shared``). ``left_out`` is an upper bound on the count of any omitted rule. A customer
    who cannot be resolved from these gets a single row with a null ``place``.
    """
    purchases = purchases.sort_by("customer_sk")
    (
        customers,
        purchased_ranks,
        purchase_counts,
        line_counts,
        order_counts,
        max_omitted_counts,
    ) = (
        purchases[name].to_numpy()
        for name in ("customer_sk", "place", "count", "lines", "orders", "left_out")
    )

    def compute_affinity(
        indices: np.ndarray | slice, shared_orders: np.ndarray
    ) -> np.ndarray:
        confidence = shared_orders / (order_counts[indices] + SHRINKAGE)
        return np.floor(
            purchase_counts[indices]
            * confidence
            / (line_counts[indices] + SHRINKAGE)
            * FIXED_POINT_SCALE
        )

    row_indices = pc.list_parent_indices(purchases["companions"]).to_numpy()
    consequent_ranks = pc.list_flatten(purchases["companions"]).to_numpy()
    affinities = compute_affinity(
        row_indices, pc.list_flatten(purchases["shared"]).to_numpy()
    )
    offsets = np.unique(customers, return_index=True)[1]
    rule_splits = np.searchsorted(row_indices, offsets[1:])
    slacks = np.add.reduceat(compute_affinity(slice(None), max_omitted_counts), offsets)
    per_customer = (
        np.split(purchased_ranks, offsets[1:]),
        np.split(consequent_ranks, rule_splits),
        np.split(affinities, rule_splits),
        slacks,
    )
    ranks, affinity_totals = zip(
        *(_select_candidates(*args, popularity, top_k) for args in zip(*per_customer))
    )
    flat_ranks = np.concatenate(ranks)
    return pa.table(
        {
            "customer_sk": purchases["customer_sk"].take(
                np.repeat(offsets, list(map(len, ranks)))
            ),
            "place": pa.array(flat_ranks, mask=flat_ranks == 0),
            "pull": np.concatenate(affinity_totals).astype(np.int64),
        }
    )


def _select_candidates(
    purchased_ranks: np.ndarray,
    consequent_ranks: np.ndarray,
    affinities: np.ndarray,
    slack: float,
    popularity: PopularityRanking,
    top_k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and affinities of the products that could reach one customer's ``top_k``.

    ``slack`` is an upper bound on the affinity that omitted rules could add to a product.
    """

    def aggregate_affinities(rank_limit: int) -> tuple[np.ndarray, np.ndarray]:
        popular_ranks = np.arange(1, rank_limit + 1)
        ranks, inverse = np.unique(
            np.concatenate([purchased_ranks, consequent_ranks, popular_ranks]),
            return_inverse=True,
        )
        totals = np.bincount(
            inverse[len(purchased_ranks) :][: len(affinities)], affinities, len(ranks)
        )
        return np.delete(ranks, inverse[: len(purchased_ranks)]), np.delete(
            totals, inverse[: len(purchased_ranks)]
        )

    unresolved = np.zeros(1, np.int64), np.zeros(1)
    max_rank = min(len(purchased_ranks) + top_k, popularity.last_places[-1])
    max_candidates = _CANDIDATES_PER_RECOMMENDATION * top_k
    ranks, totals = aggregate_affinities(max_rank)
    top_scores = np.sort(popularity.scores(ranks, totals))[::-1][:top_k]
    threshold = top_scores.min(initial=np.inf)
    if slack and (extended_rank := popularity.reach(slack, threshold)) > max_rank:
        if extended_rank > max_rank + max_candidates:
            return unresolved
        ranks, totals = aggregate_affinities(extended_rank)
    is_candidate = popularity.scores(ranks, totals + slack) >= threshold
    return (
        unresolved
        if slack and is_candidate.sum() > max_candidates
        else (ranks[is_candidate], totals[is_candidate])
    )
