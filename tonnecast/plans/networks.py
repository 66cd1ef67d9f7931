"""Quantile forecasts from global neural networks shared across all target series."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonnecast.defaults import HORIZON, ORIGIN, SEED
from tonnecast.operators import networks
from tonnecast.operators.joins import union_with_label
from tonnecast.operators.networks import Network
from tonnecast.operators.panel import collect_calendar_histories
from tonnecast.plans import inputs
from tonnecast.session import cached, materialize, run_concurrently
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.model_store import NETWORK_FORMAT, ModelStore

log = logging.getLogger(__name__)


def _parameters(
    spark: SparkSession, data_dir: str, origin: int, horizon: int, seed: int
) -> dict:
    fingerprints = inputs.input_fingerprints(
        spark, data_dir, "sell_in", "forecast_targets"
    )
    return {"origin": origin, "horizon": horizon, "seed": seed, "inputs": fingerprints}


def forecast_neural_networks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a ``recurrent`` and an ``attention`` network, and return their quantile forecasts."""
    experiment = Experiment(spark, output)
    parameters = _parameters(spark, data_dir, origin, horizon, seed)
    series_df = inputs.target_calendars(spark, data_dir, origin)

    def forecast(windows_df: DataFrame, architecture: str) -> DataFrame:
        train_fn = partial(
            networks.train, windows_df, Network.untrained(architecture, horizon, seed)
        )
        store = ModelStore(
            spark, experiment.path("models", architecture), NETWORK_FORMAT
        )
        network, _ = store.reuse_or_train(parameters, train_fn)
        return networks.convert_to_tonnes(
            networks.predict(networks.build_latest_windows(series_df), network)
        )

    with cached(
        networks.build_training_windows(series_df, horizon, seed)
    ) as windows_df:
        forecasts = run_concurrently(
            spark,
            [
                partial(forecast, windows_df, architecture)
                for architecture in networks.KINDS
            ],
        )
    return union_with_label("model", dict(zip(networks.KINDS, forecasts)))


def _pretrain(
    spark: SparkSession, data_dir: str, origin: int, horizon: int, seed: int
) -> Network | None:
    """Pretrain a network on non-target products. Return None if they yield no training windows."""
    panel_df = inputs.product_panel(spark, data_dir, last=origin)
    non_target_df = panel_df.join(
        inputs.targets(spark, data_dir), "product_id", "left_anti"
    )
    network = networks.fit_network(
        materialize(collect_calendar_histories(non_target_df, [origin])),
        "attention",
        horizon,
        seed,
    )
    return network if network.n_windows else None


def forecast_pretrained_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    seed: int = SEED,
    pretrained: str | None = None,
) -> DataFrame:
    """Return three forecast variants from a network pretrained on other series.

    ``model`` is ``as_is`` (zero-shot), ``fine_tuned`` (one epoch on the targets at a low learning rate) or
    ``with_regressor`` (adjusted for calendar effects). ``pretrained`` is the directory of a saved network with
    the same horizon; if omitted, a network is first trained on non-target products. The ``pretraining`` report
    records the corpus size. If the corpus is empty, no pretrained network is saved and the
    only ``model`` is ``from_scratch``, trained directly on the targets.
    """
    experiment = Experiment(spark, output)
    store = ModelStore(
        spark, pretrained or experiment.path("models", "pretrained"), NETWORK_FORMAT
    )
    if pretrained:
        network = store.load()
        if network is None or not network.n_windows:
            raise ValueError(f"{pretrained} holds no trained network")
    else:
        pretrain_args = (spark, data_dir, origin, horizon, seed)
        network, _ = store.reuse_or_train(
            _parameters(*pretrain_args), partial(_pretrain, *pretrain_args)
        )
    experiment.report("pretraining", corpus_windows=network.n_windows if network else 0)
    if network and network.horizon != horizon:
        raise ValueError(
            f"the network forecasts {network.horizon} months, not {horizon}"
        )

    series_df = inputs.target_calendars(spark, data_dir, origin)
    latest_windows_df = networks.build_latest_windows(series_df)
    if network is None:
        log.warning(
            "no series besides the targets to pretrain on: training on the targets from scratch"
        )
        fallback_network = networks.fit_network(series_df, "attention", horizon, seed)
        return union_with_label(
            "model",
            {
                "from_scratch": networks.convert_to_tonnes(
                    networks.predict(latest_windows_df, fallback_network)
                )
            },
        )

    zero_shot_df = networks.predict(latest_windows_df, network)
    with cached(
        networks.build_training_windows(series_df, horizon, seed)
    ) as windows_df:
        fine_tuned_network = networks.train(windows_df, network, passes=1, rate=0.003)
        month_effects_df = materialize(
            networks.fit_month_effects(networks.predict(windows_df, network))
        )
    forecasts = {
        "as_is": zero_shot_df,
        "fine_tuned": networks.predict(latest_windows_df, fine_tuned_network),
        "with_regressor": networks.apply_month_effects(zero_shot_df, month_effects_df),
    }
    return union_with_label(
        "model",
        {model: networks.convert_to_tonnes(df) for model, df in forecasts.items()},
    )
