"""The recurrent network uses in-place operations and small batches to keep its working set in the CPU cache."""

import tracemalloc

import numpy as np

from fitloom.models.sequence_classifier import RecurrentArchitecture

NET = RecurrentArchitecture(n_inputs=3, units=50, n_classes=4)
N_STEPS = 40
WEIGHTS = NET.initial_weights(0).astype(float) + 0.01


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradient_stores_only_states_and_derivatives():
    rows = np.random.default_rng(0).normal(size=(32, N_STEPS * NET.n_inputs))
    labels = np.arange(32) % 4
    gradient, peak_bytes = measure_peak_memory(
        lambda: NET.gradient(WEIGHTS, rows, labels)
    )
    row_gradients = [NET.gradient(WEIGHTS, rows[[i]], labels[[i]]) for i in range(32)]
    assert np.allclose(gradient, np.mean(row_gradients, axis=0), rtol=0, atol=1e-12)
    assert peak_bytes < 2.6 * 8 * len(rows) * N_STEPS * NET.units


def test_predict_processes_large_input_in_batches():
    rows = np.random.default_rng(0).normal(size=(6001, N_STEPS * NET.n_inputs))
    (states, _), peak_bytes = measure_peak_memory(lambda: NET.predict(WEIGHTS, rows))
    (input_kernel, recurrent_kernel, bias, _, _), expected = NET.parts(
        WEIGHTS
    ), np.zeros_like(states)
    for inputs in np.hsplit(rows, N_STEPS):
        expected = np.tanh(inputs @ input_kernel + expected @ recurrent_kernel + bias)
    assert np.allclose(states, expected, rtol=0, atol=1e-12)
    assert peak_bytes < 2 * states.nbytes
