"""Estimate the share of amounts inflated about 100x by decimal commas parsed as thousands separators."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log10, try_divide

from salesmill.models.tickets import IS_PRICED
from salesmill.operators.quantiles import frequency_table, moments
from salesmill.sources.scratch import create_literal_table

MIXTURE_SCHEMA = {
    "component": "string",
    "weight": "double",
    "mean": "double",
    "std": "double",
    "n": "bigint",
}
MIN_STD = 0.01


@dataclass(frozen=True)
class _Component:
    name: str
    weight: float
    mean: float

    def log_density_at_zero(self, std: float) -> float:
        return (
            math.log(self.weight) if self.weight else -math.inf
        ) - self.mean**2 / (2 * std**2)


_INITIAL_COMPONENTS = [
    _Component("ordinary", weight=0.5, mean=0.0),
    _Component("inflated", weight=0.5, mean=2.0),
]
_INITIAL_STD = 0.5


def _log_odds(components: list[_Component], std: float) -> Column:
    """Return the log odds that ``value`` belongs to the second component. A shared variance makes them linear."""
    first, second = components
    intercept = second.log_density_at_zero(std) - first.log_density_at_zero(std)
    return intercept + col("value") * ((second.mean - first.mean) / std**2)


def _em_step(
    ratios: DataFrame, n: int, components: list[_Component], std: float
) -> list[_Component]:
    """Run one expectation-maximisation step as a single aggregation with two sums per component."""
    responsibilities = ("weight / (1 + exp(log_odds))", "weight / (1 + exp(-log_odds))")
    sums = ratios.withColumn("log_odds", _log_odds(components, std)).selectExpr(
        *(
            f"array(sum({responsibility}), sum({responsibility} * value))"
            for responsibility in responsibilities
        )
    )
    return [
        _Component(
            component.name,
            soft_count / n,
            weighted_sum / soft_count if soft_count else component.mean,
        )
        for component, (soft_count, weighted_sum) in zip(components, sums.first())
    ]


def amount_scale_mixture(df: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit a mixture of ``ordinary`` and ``inflated`` Gaussians with shared variance to log10(amount_usd / price_list).

    The ``weight`` of the inflated component estimates the share of misparsed amounts. Each iteration is one pass over
    the materialized distinct ratios.
    """
    ratios = frequency_table(
        df.filter(IS_PRICED), log10(try_divide("amount_usd", "price_list"))
    )
    n, overall_mean, overall_std, _, _ = moments(ratios).first()
    if n == 0:
        return create_literal_table(df.sparkSession, [], MIXTURE_SCHEMA)
    overall_variance = (overall_std or 0.0) ** 2 * (n - 1) / n

    components, std = _INITIAL_COMPONENTS, _INITIAL_STD
    for _ in range(iterations):
        components = _em_step(ratios, n, components, std)
        # Within-component variance is the total variance minus the between-component variance.
        between_variance = sum(
            component.weight * (component.mean - overall_mean) ** 2
            for component in components
        )
        std = math.sqrt(max(overall_variance - between_variance, MIN_STD**2))
    return create_literal_table(
        df.sparkSession,
        [(c.name, c.weight, c.mean, std, n) for c in components],
        MIXTURE_SCHEMA,
    )
