"""Probabilistic ensemble that blends candidate forecast distributions using weighted quantile loss."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import (
    HORIZON,
    ORIGIN,
    SEED,
    TREE_DEPTH,
    NUM_TREES,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import month_start_date
from tonnecast.operators import distributions
from tonnecast.operators.automatic import CANDIDATES, AutoSettings
from tonnecast.operators.trees import TreeSettings
from tonnecast.plans import inputs
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment


def _value_by_model(values: Mapping[str, float | None]) -> Column:
    cases = (F.when(F.col("model") == name, value) for name, value in values.items())
    return F.coalesce(*cases, F.lit(None).cast("double"))


def probabilistic_ensemble_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    candidates: Sequence[str] = CANDIDATES,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Store and return each model's mean and deciles per cutoff; write the ensemble mean to ``probabilistic.csv``.

    The ``ensemble`` averages the candidates' quantiles. Its weights are fitted only on the validation windows, where
    its ``loss`` is no higher than any candidate's. Losses and weights go to ``reports/probabilistic_validation.json``.
    """
    experiment = Experiment(spark, output)
    tree_settings = TreeSettings(trees, depth)
    settings = AutoSettings(
        origin,
        horizon,
        windows,
        candidates=candidates,
        seed=seed,
        tree_settings=tree_settings,
    )
    model_names = distributions.get_candidate_names(settings)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel_df:
        panel_df = materialize(panel_df)
    forecasts_df = materialize(
        distributions.forecast_candidate_distributions(panel_df, settings)
    )
    errors_df = forecasts_df.select(
        [F.col(name).error.alias(name) for name in model_names]
    ).unpivot([], model_names, "model", "error")
    experiment.report_failures(
        "probabilistic_fallbacks", errors_df.filter("error IS NOT NULL")
    )

    weights = distributions.fit_blend_weights(forecasts_df, model_names)
    all_forecasts_df = distributions.with_ensemble(forecasts_df, weights)
    losses = dict(
        all_forecasts_df.groupBy("model")
        .agg(distributions.weighted_quantile_loss())
        .collect()
    )
    experiment.report("probabilistic_validation", weights=weights, losses=losses)
    scored_df = all_forecasts_df.withColumns(
        {"weight": _value_by_model(weights), "loss": _value_by_model(losses)}
    )
    stored_df = experiment.table("probabilistic_forecasts").replace(scored_df)
    final_forecast_df = stored_df.filter(
        f"model = 'ensemble' AND step = {horizon}"
    ).filter(F.col("cutoff") == month_start_date(origin))
    experiment.write_forecast(
        final_forecast_df.withColumnRenamed("mean_tn", "tn"), "probabilistic"
    )
    return stored_df
