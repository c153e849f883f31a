"""`pyspark.ml` wrappers for the feature encoder, the trainers and the silhouette score.

They work with `Pipeline`, `CrossValidator` and `TrainValidationSplit`. Unlike their `pyspark.ml`
counterparts, they read and write one named column per feature instead of a vector column.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.operators.assignment import assign_two
from hearthmap.operators.encoding import FeatureEncoder, FeatureSpec
from hearthmap.operators.training import Trainer


class Encoding(Estimator):
    """Fits a `FeatureSpec`. The fitted model encodes unseen values as 0."""

    def __init__(self, spec: FeatureSpec):
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> "EncodingModel":
        return EncodingModel(self.spec.fit(dataset))


class EncodingModel(Model):
    """Transforms raw rows into an ID column and encoded feature columns."""

    def __init__(self, encoder: FeatureEncoder):
        super().__init__()
        self.encoder = encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.transform(dataset, unseen=0.0)


class Clustering(Estimator):
    """Fits a `KMeans` or `SelfOrganizingMap`. Set hyperparameters via `settings`, e.g. {"k": 5}."""

    settings = Param(Params._dummy(), "settings", "fields of the trainer to override")

    def __init__(
        self, trainer: Trainer, id_column: str, features: Sequence[str] | None = None
    ):
        super().__init__()
        self.trainer = trainer
        self.id_column = id_column
        self.features = features
        self._setDefault(settings={})

    def _fit(self, dataset: DataFrame) -> "ClusteringModel":
        trainer = replace(self.trainer, **self.getOrDefault(self.settings))
        return ClusteringModel(
            trainer.fit(dataset, self.id_column, self.features).centroids
        )


class ClusteringModel(Model):
    """Adds each row's two nearest centroids and its `silhouette` score."""

    def __init__(self, centroids: Centroids):
        super().__init__()
        self.centroids = centroids

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assign_two(dataset, self.centroids, dataset.columns)


class SilhouetteEvaluator(Evaluator):
    """Computes the mean simplified silhouette score of a `ClusteringModel`'s output."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(F.avg("silhouette")).collect()[0][0]
