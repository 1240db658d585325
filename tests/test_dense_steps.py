"""Test per-batch memory usage and numerical precision of dense operations on a wide layer."""

import tracemalloc

import numpy as np

from hostweave.models.dense import Moments, Normalization, DenseUpdate, ParallelUpdates

INPUTS = np.random.default_rng(0).normal(size=(1024, 512)).astype(np.float32)
IDS = np.arange(1024)
ONES = np.ones(512, np.float32)


def peak_memory_ratio(func, *args) -> float:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1] / INPUTS.nbytes
    finally:
        tracemalloc.stop()


def test_normalized_elu_limits_peak_memory_without_mutating_inputs():
    updates = ParallelUpdates(
        [
            DenseUpdate(
                bias=ONES,
                norm=Normalization(2 * ONES, ONES, ONES, 4 * ONES),
                activation="elu",
            )
        ]
    )
    inputs = INPUTS.copy()
    normalized = 2 * INPUTS / np.sqrt(4 + 1e-5) + 1
    assert peak_memory_ratio(updates.outputs, inputs, IDS) < 3.5
    expected = np.where(normalized > 0, normalized, np.expm1(normalized))
    np.testing.assert_allclose(updates.outputs(inputs, IDS), expected, atol=1e-5)
    np.testing.assert_array_equal(inputs, INPUTS)


def test_float32_moments_avoid_float64_copy_and_stay_precise_with_large_offset():
    assert peak_memory_ratio(Moments.of, shifted := INPUTS + 10_000) < 1.5
    moments = Moments.of(shifted)
    reference = shifted.astype(np.float64)
    np.testing.assert_allclose(moments.mean, reference.mean(axis=0), rtol=0, atol=1e-6)
    np.testing.assert_allclose(moments.variance, reference.var(axis=0), rtol=1e-5)
