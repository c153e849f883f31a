"""In-memory state of a clustering model: one weight vector per cluster."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from hearthmap.budget import MODEL_BUDGET
from hearthmap.errors import InputError, require_one_of
from hearthmap.functions.distance import METRICS


@dataclass(frozen=True, eq=False)
class Centroids:
    """K-means centroids or SOM nodes, and the distance metric used to assign rows to them.

    Rows of `weights` are sorted by ascending `ids`, so ties resolve to the lowest id
    throughout the library.
    """

    ids: np.ndarray
    weights: np.ndarray
    features: tuple[str, ...]
    metric: str = "euclidean"

    def __post_init__(self):
        require_one_of("metric", self.metric, METRICS)
        ids = np.asarray(self.ids, dtype=np.int32)
        weights = np.asarray(self.weights, dtype=np.float64)
        if not weights.size or weights.shape != (len(ids), len(self.features)):
            raise InputError(
                "a model needs at least one centroid, with one weight per feature"
            )
        if weights.size > MODEL_BUDGET.weights:
            raise InputError(
                f"the model budget is {MODEL_BUDGET.weights} weights, not {weights.size}"
            )
        if len(np.unique(ids)) < len(ids):
            raise InputError("a model holds two centroids with the same id")
        if not np.isfinite(weights).all():
            raise InputError("a model holds null, NaN or infinite weights")
        order = np.argsort(ids)
        object.__setattr__(self, "ids", ids[order])
        object.__setattr__(self, "weights", weights[order])
        object.__setattr__(self, "features", tuple(self.features))

    def __len__(self) -> int:
        return len(self.ids)

    def moved_to(self, weights: np.ndarray) -> "Centroids":
        """Return a copy with the given weights."""
        return replace(self, weights=weights)

    def under(self, metric: str) -> "Centroids":
        """Return a copy that uses the given distance metric."""
        return replace(self, metric=metric)

    def select(self, features: Sequence[str]) -> "Centroids":
        """Return a copy with only the weights for `features`, in that order."""
        feature_index = {feature: index for index, feature in enumerate(self.features)}
        missing = [feature for feature in features if feature not in feature_index]
        if missing:
            raise InputError(f"the model has no weights for: {', '.join(missing)}")
        columns = [feature_index[feature] for feature in features]
        return replace(self, weights=self.weights[:, columns], features=tuple(features))

    def aligned_with(self, features: Sequence[str]) -> "Centroids":
        """Return a copy reordered to match `features`, which must be the model's feature set."""
        missing = sorted(set(self.features) - set(features))
        if missing:
            raise InputError(
                f"the table lacks the model's features: {', '.join(missing)}"
            )
        return self.select(features)

    def cells(self, *per_centroid: Sequence) -> Iterator[tuple]:
        """Yield (cluster id, feature, weight), followed by the centroid's `per_centroid` values."""
        rows = zip(self.ids.tolist(), self.weights.tolist(), *per_centroid, strict=True)
        for cluster_id, weights, *extra in rows:
            for feature, weight in zip(self.features, weights):
                yield cluster_id, feature, weight, *extra
