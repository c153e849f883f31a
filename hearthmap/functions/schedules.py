"""Decay schedules for the SOM learning rate and neighbourhood radius."""

import math
from collections.abc import Callable

from hearthmap.errors import require_one_of

Schedule = Callable[[int, float], float]

# Each schedule returns the decay factor at step `t` of `total_steps` planned training steps.
SCHEDULES: dict[str, Schedule] = {
    "constant": lambda t, total_steps: 1.0,
    "step": lambda t, total_steps: 1 - t / total_steps,
    "decay": lambda t, total_steps: math.exp(-t / total_steps),
}


def resolve_schedule(schedule: str | Schedule) -> Schedule:
    """Look up a schedule by name, or return a custom callable unchanged."""
    if callable(schedule):
        return schedule
    require_one_of("schedule", schedule, SCHEDULES)
    return SCHEDULES[schedule]


def get_schedule_factor(schedule: str | Schedule, t: int, total_steps: float) -> float:
    """Return the decay factor at step `t`, which is always 1.0 at step 0."""
    return float(resolve_schedule(schedule)(t, total_steps)) if t else 1.0


def label(schedule: str | Schedule) -> str:
    """Return the schedule name to record in run metadata."""
    if isinstance(schedule, str):
        return schedule
    return getattr(schedule, "__name__", type(schedule).__name__)
