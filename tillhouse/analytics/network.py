"""Merchant PageRank on the bipartite customer-merchant graph."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import ScratchSpace

_MAX_ITERATIONS = 200


def merchant_ranks(
    facts: DataFrame,
    scratch: ScratchSpace,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each connected merchant's ``customers`` count and PageRank ``score``. Scores average 1 over all nodes.

    Each iteration propagates scores from merchants to customers and back, so only merchant scores are stored.
    They solve ``score = base + A score`` for a non-negative matrix A. Once an iteration changes no score by
    more than ``tolerance`` times its ``base``, every score's relative error is bounded by ``tolerance``.
    """
    edges = facts.filter("customer_id IS NOT NULL AND merchant_id IS NOT NULL").select(
        "customer_id", "merchant_id"
    )
    edges = scratch.save(edges.distinct())
    base_scores = _propagate_scores(edges, project(edges, "*", sent="0D"), damping)
    # These initial scores already sum to the correct total in every connected component.
    initial_score = f"reached / {1 - damping**2}D"
    state = scratch.save(
        project(
            base_scores,
            "merchant_id",
            "customers",
            base="reached",
            score=initial_score,
            earlier=initial_score,
        )
    )

    for weight, step_size in islice(
        _chebyshev_coefficients(damping**2), _MAX_ITERATIONS
    ):
        contributions = lookup_join(
            edges,
            project(state, "merchant_id", sent="score / customers"),
            ["merchant_id"],
            "inner",
        )
        next_state = project(
            _propagate_scores(edges, contributions, damping).join(
                state.selectExpr("merchant_id", "base", "score", "earlier"),
                "merchant_id",
            ),
            "* EXCEPT (score, earlier)",
            moved="abs(reached - score) / base",
            score=f"earlier + {weight}D * (score + {step_size}D * (reached - score) - earlier)",
            earlier="score",
        )
        state = scratch.save(next_state)
        if state.filter(f"moved >= {tolerance}D").isEmpty():
            return project(state, "merchant_id", "customers", score="reached")
    raise ArithmeticError(
        f"The scores did not settle within {tolerance} in {_MAX_ITERATIONS} steps."
    )


def _propagate_scores(
    edges: DataFrame, contributions: DataFrame, damping: float
) -> DataFrame:
    """Propagate per-edge contributions (``sent``) through customers to get new merchant scores (``reached``)."""
    customer_contributions = contributions.groupBy("customer_id").agg(
        *aliased_exprs(returned=f"({1 - damping}D + {damping}D * sum(sent)) / count(*)")
    )
    agg_exprs = aliased_exprs(
        customers="count(*)", reached=f"{1 - damping}D + {damping}D * sum(returned)"
    )
    return (
        lookup_join(edges, customer_contributions, ["customer_id"], "inner")
        .groupBy("merchant_id")
        .agg(*agg_exprs)
    )


def _chebyshev_coefficients(largest_eigenvalue: float) -> Iterator[tuple[float, float]]:
    """Yield coefficients for Chebyshev acceleration, which needs under a third of the unaccelerated iterations."""
    step_size = 2 / (2 - largest_eigenvalue)
    spectral_radius_squared = (step_size - 1) ** 2
    yield 1.0, step_size
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius_squared * weight / 4)
        yield weight, step_size
