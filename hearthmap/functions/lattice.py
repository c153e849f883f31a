"""Self-organizing map (SOM) topology: node coordinates, adjacency and neighbourhood weights."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import InputError, SettingsError, require_count, require_one_of

TOPOLOGIES = ("rectangular", "hexagonal")

# Squared distance between diagonal neighbours on a hexagonal grid; on a rectangular grid it is 2.
_ADJACENT_DISTANCE = 1.25


@dataclass(frozen=True)
class Lattice:
    """A `width` by `height` grid whose nodes are numbered from 0 in row-major order.

    A hexagonal grid offsets every other column by -0.5 in y, starting from the last column.
    """

    width: int
    height: int
    topology: str = "rectangular"

    def __post_init__(self):
        require_count("width", self.width, 1)
        require_count("height", self.height, 1)
        require_one_of("topology", self.topology, TOPOLOGIES)
        if self.size > MODEL_BUDGET.nodes:
            raise SettingsError(
                f"the model budget is {MODEL_BUDGET.nodes} nodes, not {self.size}"
            )

    @property
    def size(self) -> int:
        return self.width * self.height

    def require_nodes(self, model: Centroids) -> None:
        """Raise InputError unless the model's ids exactly match this grid's node ids."""
        if not np.array_equal(model.ids, np.arange(self.size)):
            raise InputError(
                f"a {self.width}x{self.height} map needs nodes 0 to {self.size - 1}"
            )

    def x(self, node_id: Column) -> Column:
        """Return a node's x coordinate (grid column)."""
        return node_id % self.width

    def y(self, node_id: Column) -> Column:
        """Return a node's y coordinate: an integer if rectangular, a multiple of 0.5 if hexagonal."""
        row = F.floor(node_id / self.width).cast("int")
        return (
            row - self._drop(self.x(node_id)) if self.topology == "hexagonal" else row
        )

    def squared_distances(self) -> np.ndarray:
        """Return the pairwise squared grid distances between nodes, without wrap-around."""
        y, x = np.divmod(np.arange(self.size, dtype=np.float64), self.width)
        if self.topology == "hexagonal":
            y -= self._drop(x)
        return np.subtract.outer(x, x) ** 2 + np.subtract.outer(y, y) ** 2

    def adjacency(self) -> np.ndarray:
        """Return the boolean adjacency matrix; a node is not adjacent to itself."""
        distances = self.squared_distances()
        return (distances > 0) & (distances <= _ADJACENT_DISTANCE)

    def influence(self, sigma: float) -> np.ndarray:
        """Return the Gaussian neighbourhood matrix, or the identity if `sigma` is <= 0 or near 0."""
        denominator = 2 * sigma**2
        if sigma <= 0 or denominator < np.finfo(float).eps:
            return np.eye(self.size)
        return np.exp(-self.squared_distances() / denominator)

    def _drop(self, x):
        """Return the y offset to subtract for hexagonal column `x` (a Column or an array)."""
        return (self.width - x) % 2 * 0.5
