"""Repeatable pseudo-random numbers inside tasks."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread 64-bit hashes (SplitMix64)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers within [0, 1)."""
    return (hashes >> np.uint64(11)) / 2.0**53
