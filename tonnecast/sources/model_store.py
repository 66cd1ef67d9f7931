"""Model persistence. A saved model is reused only if its training parameters match."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tonnecast.operators.networks import Network
from tonnecast.sources import files
from tonnecast.sources.versioned import CommitLog, new_version_id


@dataclass(frozen=True)
class ModelFormat:
    """Save and load functions for one model type."""

    save: Callable[[SparkSession, str, Any], None]
    load: Callable[[SparkSession, str], Any]


JSON_FORMAT = ModelFormat(files.write_json, files.read_json)
GBT_FORMAT = ModelFormat(
    lambda spark, path, model: model.write().session(spark).save(path),
    lambda spark, path: GBTRegressionModel.read().session(spark).load(path),
)
NETWORK_FORMAT = ModelFormat(
    lambda spark, path, network: files.write_json(spark, path, network.to_json()),
    lambda spark, path: Network.from_json(files.read_json(spark, path)),
)


class ModelStore:
    """Versioned storage for one model. A partially written model is never loaded."""

    def __init__(
        self, spark: SparkSession, folder: str, model_format: ModelFormat = JSON_FORMAT
    ):
        self._spark = spark
        self._folder = folder
        self._format = model_format
        self._log = CommitLog(spark, folder)

    def save(self, model, parameters: dict) -> None:
        """Save a model with its training parameters. Pass None to record that no model could be trained."""
        version = None if model is None else new_version_id()
        if version:
            self._format.save(self._spark, files.join(self._folder, version), model)
        self._log.append({"parameters": parameters, "version": version})

    def load(self):
        record = self._log.latest()
        if record is None:
            raise FileNotFoundError(f"no complete model at {self._folder}")
        version = record["version"]
        return version and self._format.load(
            self._spark, files.join(self._folder, version)
        )

    def parameters(self) -> dict | None:
        """Return the saved training parameters, or None if nothing has been saved."""
        return (self._log.latest() or {}).get("parameters")

    def matches(self, parameters: dict) -> bool:
        return self.parameters() == json.loads(json.dumps(parameters))

    def reuse_or_train(
        self, parameters: dict, train: Callable[[], Any]
    ) -> tuple[Any, str]:
        """Return the model for ``parameters`` and whether it was ``reused`` or ``trained``."""
        if self.matches(parameters):
            return self.load(), "reused"
        model = train()
        self.save(model, parameters)
        return model, "trained"
