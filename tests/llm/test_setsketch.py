"""Tests for SetSketch registers and Jaccard estimation."""

import numpy as np
import pytest

from tallyline.llm.setsketch import (
    BASE,
    RATE,
    REGISTERS,
    estimate_jaccard,
    compute_sketches,
)


def random_elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def test_union_sketch_equals_elementwise_max_of_subset_sketches():
    elements = random_elements(5000)
    union, empty, *subsets = build_sketches(
        elements, elements[:0], elements[:1], elements[1:40], elements[20:][::-1]
    )
    assert (np.max(subsets, axis=0) == union).all()
    assert not empty.any()
    assert (
        build_sketches(*elements[:60, None]).max(axis=0)
        == build_sketches(elements[:60])[0]
    ).all()


@pytest.mark.parametrize("size", [1, 30, 100_000])
def test_registers_are_truncated_exponential_minima(size):
    minima = BASE ** -build_sketches(random_elements(size))[0].astype(float)
    assert 1 / (RATE * minima.mean()) == pytest.approx(size, rel=4 / REGISTERS**0.5)


@pytest.mark.parametrize(
    "only_a, shared, only_b",
    [(1, 8, 1), (0, 400, 100), (300, 100, 50), (0, 7, 0), (9, 0, 9)],
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_register_match_rate(
    only_a, shared, only_b
):
    union_size = only_a + shared + only_b
    pools = [random_elements(union_size, seed) for seed in range(150)]
    a = build_sketches(*(pool[: only_a + shared] for pool in pools))
    b = build_sketches(*(pool[only_a:] for pool in pools))
    estimates = estimate_jaccard(
        a, b, np.array(only_a + shared), np.array(shared + only_b)
    )
    assert estimates.mean() == pytest.approx(shared / union_size, abs=0.01)
    assert estimates.std() <= (a == b).mean(axis=1).std() + 1e-9


def test_jaccard_estimate_maximizes_exact_likelihood():
    pool = random_elements(1000)
    a, b = build_sketches(pool[:900], pool[300:])
    u = 900 / 1600
    v = 700 / 1600
    grid = np.linspace(0.01, 0.77, 7601)
    p_greater, p_less = (
        -np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE)
        for x in (u - v * grid, v - u * grid)
    )
    counts = [(a > b).sum(), (a < b).sum(), (a == b).sum()]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate_jaccard(a, b, np.array(900), np.array(700)) == pytest.approx(
        grid[log_likelihood.argmax()], abs=1e-3
    )
