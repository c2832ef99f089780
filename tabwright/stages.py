"""Base classes for ``pyspark.ml`` stages implemented as dataclasses."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tabwright.concurrency import map_concurrently
from tabwright.operators.frames import create_local_df
from tabwright.storage import copy_folder, new_scratch_path, read_materialised


class Stage(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Storable:
    """A dataclass that can be serialised with a model. Fields hold JSON values, DataFrames, models or storables."""

    kinds: ClassVar[dict[str, type]] = {}

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        Storable.kinds[cls.__qualname__] = cls


@dataclass(frozen=True)
class SavedModel:
    """A reference to a saved MLlib model that is loaded on demand. Saving the parent stage copies its files."""

    path: str

    @classmethod
    def of(cls, spark: SparkSession, model: MLWritable) -> SavedModel:
        """Save a model to the shared directory and return a reference to it."""
        model.save(path := new_scratch_path(spark, "model"))
        return cls(path)

    def load(self, spark: SparkSession) -> Model:
        return DefaultParamsReader.loadParamsInstance(self.path, spark)


class FittedStage(Storable, Model, MLReadable, MLWritable):
    """A model whose state is its dataclass fields. It can be saved and loaded alone or in a ``PipelineModel``."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    """Writes DataFrames and MLlib models as numbered parts, and all other state as JSON metadata."""

    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        parts: list[DataFrame | MLWritable | SavedModel] = []

        def encode(value: Any) -> dict:
            if isinstance(value, Storable):
                return {
                    "@kind": type(value).__qualname__,
                    **{f.name: getattr(value, f.name) for f in fields(value)},
                }
            if not isinstance(value, (DataFrame, MLWritable, SavedModel)):
                raise TypeError(
                    f"A fitted stage cannot save a value of type {type(value).__name__}"
                )
            parts.append(value)
            return {"@part": len(parts) - 1}

        def save_part(index: int) -> None:
            part = parts[index]
            part_path = f"{path}/parts/{index}"
            if isinstance(part, DataFrame):
                (part.coalesce(1) if part.isLocal() else part).write.parquet(part_path)
            elif isinstance(part, SavedModel):
                copy_folder(self.sparkSession, part.path, part_path)
            else:
                part.save(part_path)

        metadata = {
            "class": f"{type(self.stage).__module__}.{type(self.stage).__name__}",
            "state": json.dumps(self.stage, default=encode),
            "is_table": [isinstance(part, DataFrame) for part in parts],
            "stays_saved": [isinstance(part, SavedModel) for part in parts],
        }
        map_concurrently(self.sparkSession, save_part, range(len(parts)))
        create_local_df(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        ).write.text(f"{path}/metadata")


class _Reader(MLReader):
    def load(self, path: str) -> FittedStage:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)

        def load_part(index: int) -> Any:
            if metadata["is_table"][index]:
                return read_materialised(spark, f"{path}/parts/{index}")
            saved_model = SavedModel(f"{path}/parts/{index}")
            return (
                saved_model
                if metadata["stays_saved"][index]
                else saved_model.load(spark)
            )

        parts = map_concurrently(spark, load_part, range(len(metadata["is_table"])))

        def decode(value: dict) -> Any:
            if "@kind" in value:
                return Storable.kinds[value.pop("@kind")](**value)
            return parts[value["@part"]] if "@part" in value else value

        return json.loads(metadata["state"], object_hook=decode)
