"""Model size limits, enforced because models are serialized and sent to every task."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from hearthmap.errors import require_count


@dataclass
class ModelBudget:
    """Limits on the `weights` processed at once (8 bytes each) and the `nodes` in a map.

    A map's neighbourhood matrix is dense (nodes x nodes) and takes 128 MB for a 64x64 map.
    """

    weights: int = 1 << 22
    nodes: int = 4096


MODEL_BUDGET = ModelBudget()


@contextmanager
def model_budget(
    weights: int | None = None, nodes: int | None = None
) -> Iterator[None]:
    """Temporarily override the process-wide model size limits."""
    previous_limits = MODEL_BUDGET.weights, MODEL_BUDGET.nodes
    new_limits = [
        old if new is None else new
        for old, new in zip(previous_limits, (weights, nodes))
    ]
    for name, limit in zip(("weights", "nodes"), new_limits):
        require_count(name, limit, 1)
    MODEL_BUDGET.weights, MODEL_BUDGET.nodes = new_limits
    try:
        yield
    finally:
        MODEL_BUDGET.weights, MODEL_BUDGET.nodes = previous_limits
