"""SetSketch (Ertl, VLDB 2021): a compact, mergeable sketch in which similar sets tend to share register values.

Each element generates an exponentially distributed value per register. A register encodes the minimum,
quantised to a power of `BASE`. The sketch of a union is the element-wise maximum of the registers.
"""

import numpy as np

from tallyline.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_parent_indices

REGISTERS = 288
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20

_REGISTER_BITS = np.uint64(24)
_REGISTER_MASK = np.uint64((1 << 24) - 1)
_UNIFORM_STEP = 2.0**-40


def compute_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. ``elements`` holds the concatenated element hashes of all sets.

    Each element generates ascending values using exponential spacings and assigns each to a random
    register. It stops once a value is too large to update any register, so the cost is roughly the set
    size plus ``REGISTERS * log(REGISTERS)``, rather than their product. Empty sets have all-zero registers.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    set_indices = counts_to_parent_indices(sizes)
    last_values = np.zeros(len(elements))
    n_generated = 0
    while len(elements):
        n_active_sets = np.count_nonzero(set_indices[1:] != set_indices[:-1]) + 1
        n_steps = max(n_active_sets * REGISTERS // len(elements), 1)
        bits = mix64(
            np.arange(n_generated + 1, n_generated + n_steps + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
            + elements
        )
        values = -np.log(
            ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) * _UNIFORM_STEP
        )
        values[0] += last_values
        if n_steps > 1:
            values = values.cumsum(axis=0)
        register_indices = (
            ((bits & _REGISTER_MASK) * np.uint64(REGISTERS)) >> _REGISTER_BITS
        ).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_indices * REGISTERS + register_indices).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        n_generated = n_generated + n_steps
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard estimate for non-empty sets, given their registers and sizes.

    Let ``u`` and ``v`` be each set's fraction of the summed sizes. A register of ``a`` is greater than that
    of ``b`` with probability ``u - v * J`` and less with probability ``v - u * J``, to within
    ``(BASE - 1) / 8``. The joint likelihood of the greater, less and equal counts is maximised at the
    smaller root of a quadratic.
    """
    n_greater = np.count_nonzero(a > b, axis=-1)
    n_less = np.count_nonzero(a < b, axis=-1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    term_a = u * u * (REGISTERS - n_greater)
    term_b = v * v * (REGISTERS - n_less)
    sqrt_discriminant = np.sqrt(
        (term_a - term_b) ** 2 + 4 * n_greater * n_less * (u * v) ** 2
    )
    return (term_a + term_b - sqrt_discriminant) / (2 * REGISTERS * u * v)
