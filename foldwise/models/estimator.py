"""Adapters for using any classifier as a `pyspark.ml.Pipeline` stage."""

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from foldwise.models.base import Classifier, Model
from foldwise.models.store import load_model, save_model
from foldwise.models.training_set import TrainingSet
from foldwise.sources.folders import join_path


class CategoricalEstimator(ml.Estimator, HasInputCols, HasLabelCol, HasPredictionCol):
    """One-hot encodes the categorical `inputCols` and fits a classifier on them."""

    def __init__(self, classifier: Classifier, id_col: str, **params) -> None:
        super().__init__()
        self.classifier, self.id_col = classifier, id_col
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "CategoricalModel":
        features = {name: name for name in self.getInputCols()}
        training = TrainingSet.one_hot(
            dataset, features, self.id_col, self.getLabelCol()
        )
        return self._copyValues(CategoricalModel(self.classifier.fit(training)))


class CategoricalModel(ml.Model, HasPredictionCol, MLReadable, MLWritable):
    """Adds a `probability` vector and the predicted class as a double, like MLlib classifiers."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred_col = self.getPredictionCol()
        scored_df = self.model.transform(dataset).withColumnRenamed(
            "predicted", pred_col
        )
        probs = array_to_vector(array(1 - col("probability"), "probability"))
        return scored_df.withColumns(
            {"probability": probs, pred_col: col(pred_col).cast("double")}
        )


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, join_path(path, "model"))


class _Reader(MLReader):
    def load(self, path: str) -> CategoricalModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = CategoricalModel(
            load_model(self.sparkSession, join_path(path, "model"))
        )
        DefaultParamsReader.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage
