"""Forecast blending by forward selection with replacement (Caruana et al., 2004).

The method is gradient-free, so it also supports non-differentiable error metrics such as a median.
Validation data must have an ``actual`` column and one forecast column per model.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.operators.ensemble import Blend
from tonnecast.operators.ranking import exact_medians
from tonnecast.operators.scoring import mae, rmse, total_error_rate

# Takes the validation rows, repeated per ``blend`` with its forecast in ``tn``, and returns a ``score`` per ``blend``.
Measure = Callable[[DataFrame], DataFrame]

# Round scores before comparing them so that floating-point error cannot break a tie.
_SCORE_DECIMALS = 9


def make_aggregate_measure(score_fn: Callable[[Column, Column], Column]) -> Measure:
    """Build a measure from an aggregate function of the error and actual columns."""
    return lambda rows: rows.groupBy("blend").agg(
        score_fn(F.col("tn") - F.col("actual"), F.col("actual")).alias("score")
    )


def median_relative_error(rows: DataFrame) -> DataFrame:
    """Compute each blend's exact median absolute relative error without collecting its errors in one task."""
    errors_df = rows.selectExpr(
        "blend", "try_divide(abs(tn - actual), abs(actual)) AS relative"
    )
    return exact_medians(errors_df, "relative", ["blend"]).withColumnRenamed(
        "median", "score"
    )


MEASURES = {
    "median_relative_error": median_relative_error,
    "rmse": make_aggregate_measure(lambda error, actual: rmse(error)),
    "mae": make_aggregate_measure(lambda error, actual: mae(error)),
    "total_error_rate": make_aggregate_measure(total_error_rate),
}


@dataclass(frozen=True)
class SelectionResult:
    """The selected model and resulting score of each round, and the blend from the best round."""

    rounds: list[tuple[str, float]]
    blend: Blend | None


def _score_blends(
    validation_df: DataFrame,
    forecast_cols: Mapping[str, str],
    blends: list[tuple],
    measure: Measure,
) -> dict[tuple, float]:
    """Score a batch of blends, each a sorted tuple of model names. Missing or NaN scores become infinity."""
    models = sorted(forecast_cols)
    base_df = validation_df.drop("blend", "tn")
    # Encode the blends as data: one expression per blend generates code too large for the JVM to optimize.
    blend_counts = F.from_json(
        F.lit(str([list(map(blend.count, models)) for blend in blends])),
        "array<array<int>>",
    )
    count_exprs = [f"times_picked[{index}]" for index in range(len(models))]
    weighted_sum = " + ".join(
        f"IF({n} > 0, {n} * `{forecast_cols[model]}`, 0)"
        for n, model in zip(count_exprs, models)
    )
    exploded_df = base_df.select(
        "*", F.posexplode(blend_counts).alias("blend", "times_picked")
    )
    blended_df = exploded_df.withColumn(
        "tn", F.expr(f"({weighted_sum}) / ({' + '.join(count_exprs)})")
    ).drop("times_picked")
    scores = dict(
        measure(blended_df)
        .select("blend", "score")
        .filter("NOT isnan(score) AND score IS NOT NULL")
        .collect()
    )
    return {
        blend: round(scores.get(index, math.inf), _SCORE_DECIMALS)
        for index, blend in enumerate(blends)
    }


def forward_selection(
    validation_df: DataFrame,
    forecast_cols: Mapping[str, str],
    measure: Measure,
    max_rounds: int = 25,
    blends_per_pass: int = 64,
) -> SelectionResult:
    """Greedily add the model that minimizes the score each round, breaking ties by name, and keep the best round.

    ``forecast_cols`` maps each model to its forecast column in the materialized ``validation_df``. Each pass over
    the data scores every candidate blend for the next few rounds, up to ``blends_per_pass``. The result's
    ``blend`` is None if no candidate can be scored.
    """
    if max_rounds < 1 or not forecast_cols:
        raise ValueError("selection needs a model and a round")
    models, selected, history, scores = sorted(forecast_cols), [], [], {}

    def list_candidates(depth: int) -> list[tuple]:
        return [
            tuple(sorted([*selected, *additions]))
            for additions in combinations_with_replacement(models, depth)
        ]

    while len(selected) < max_rounds:
        if not scores.keys() >= set(blends := list_candidates(1)):
            for depth in range(2, max_rounds - len(selected) + 1):
                if (
                    len(blends) + math.comb(len(models) + depth - 1, depth)
                    > blends_per_pass
                ):
                    break
                blends += list_candidates(depth)
            scores |= _score_blends(validation_df, forecast_cols, blends, measure)
        score, model = min(zip(map(scores.get, list_candidates(1)), models))
        if score == math.inf:
            break
        selected.append(model)
        history.append((model, score))
    if not history:
        return SelectionResult([], None)
    score, best_round = min(
        (score, round_number) for round_number, (_, score) in enumerate(history, 1)
    )
    weights = {
        model: selected[:best_round].count(model) / best_round
        for model in forecast_cols
    }
    return SelectionResult(
        history,
        Blend(weights, {model: scores[(model,)] for model in forecast_cols}, score),
    )
