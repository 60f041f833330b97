"""Saving fitted models with their input names, and loading the current one."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from loanlens.modeling.gbt import FittedModel
from loanlens.sources.tables import TableStore


class ModelStore:
    """Versioned model folders; the current version is tracked like a table's."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark: SparkSession = store.spark

    def _path(self, name: str, version: str) -> str:
        return self.store.table_path(f"models/{name}", version)

    def save(self, model: FittedModel, name: str) -> str:
        from loanlens.session import new_run_id

        version = new_run_id()
        path = self._path(name, version)
        model.pipeline.write().save(f"{path}/pipeline")
        info = json.dumps({"feature_names": model.feature_names, "fill_values": model.fill_values,
                           "label": model.label, "caps": model.caps, "state_levels": model.state_levels})
        self.spark.createDataFrame([(info,)], "value string").coalesce(1).write.text(f"{path}/info")
        self.store.publish({f"models/{name}": version})
        return path

    def load(self, name: str) -> tuple[FittedModel, str] | None:
        version = self.store.current_version(f"models/{name}")
        if version is None:
            return None
        return self.load_from(self._path(name, version))

    def load_from(self, path: str) -> tuple[FittedModel, str]:
        """The model that :meth:`save` wrote to ``path``, whichever is current by now."""
        info = json.loads(self.spark.read.text(f"{path}/info").first()[0])
        return FittedModel(PipelineModel.load(f"{path}/pipeline"), **info), path
