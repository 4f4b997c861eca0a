"""The isolation forest as a ``pyspark.ml`` estimator, for use in a ``Pipeline``."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from rowvet.operators.iforest import IsolationForest, IsolationForestModel


class _ForestParams(HasInputCols, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    sampleSize = Param(Params._dummy(), "sampleSize", "training rows of each tree", TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "share of training rows above the cut", TypeConverters.toFloat)
    scoreCol = Param(Params._dummy(), "scoreCol", "output column of the score", TypeConverters.toString)
    outlierCol = Param(Params._dummy(), "outlierCol", "output column of the outlier flag", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(seed=42, numTrees=100, sampleSize=256, contamination=0.05, scoreCol="score", outlierCol="outlier")


class IsolationForestEstimator(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an isolation forest on ``inputCols``; see ``IsolationForest`` for what it does."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestTransformer:
        forest = IsolationForest(
            features=self.getInputCols(),
            n_trees=self.getOrDefault("numTrees"),
            sample_size=self.getOrDefault("sampleSize"),
            contamination=self.getOrDefault("contamination"),
            seed=self.getSeed(),
        ).fit(dataset)
        return self._copyValues(IsolationForestTransformer(forest))


class IsolationForestTransformer(Model, _ForestParams, MLWritable, MLReadable):
    """Adds ``scoreCol`` and ``outlierCol`` from the fitted ``forest``."""

    def __init__(self, forest: IsolationForestModel | None = None) -> None:
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forest.transform(dataset, self.getOrDefault("scoreCol"), self.getOrDefault("outlierCol"))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, stage: IsolationForestTransformer) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.forest.save(self.sparkSession, f"{path}/forest")


class _ForestReader(MLReader):
    def load(self, path: str) -> IsolationForestTransformer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = IsolationForestTransformer(IsolationForestModel.load(self.sparkSession, f"{path}/forest"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
