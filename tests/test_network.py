import threading
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import MagicMock

import numpy as np
import pytest

from acctrisk.model import network
from tests.by_hand import compute_logit


@pytest.fixture
def small():
    weights = {
        name: 3 * tensor.astype(np.float64)
        for name, tensor in network.init_weights(3, 4, seed=1).items()
    }
    return weights, np.random.default_rng(2).normal(size=(5, 3, 6))


def test_parameter_count():
    assert (
        sum(tensor.size for tensor in network.init_weights(57, 64, seed=0).values())
        == 512 * 57 + 141_441
    )


def test_forward_pass_matches_reference(small):
    weights, x = small
    expected = [compute_logit(weights, list(x[:, :, account])) for account in range(6)]
    assert network.ForwardPass(weights, x).logits == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradients_match_finite_differences(small, dropout):
    weights, x = small
    labels = np.array([1, 0, 0, 1, 0, 0])

    def run_forward():
        result = network.ForwardPass(weights, x, dropout, np.random.default_rng(3))
        return result, *network.loss_and_gradient(result.logits, labels, pos_weight=2.0)

    result, _, grad_logits = run_forward()
    gradients = result.gradients(grad_logits)
    assert gradients.keys() == weights.keys()
    for name, tensor in weights.items():
        assert np.abs(gradients[name]).max() > 1e-5
        for index in np.ndindex(tensor.shape):
            value, losses = tensor[index], []
            for tensor[index] in (value + 1e-6, value - 1e-6):
                losses.append(run_forward()[1])
            tensor[index] = value
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def make_padded_batch(lengths: list[int], slots: int) -> np.ndarray:
    x = np.random.default_rng(4).normal(size=(slots, 3, len(lengths)))
    return x * (np.arange(slots, 0, -1)[:, None, None] <= lengths)


@pytest.mark.parametrize(
    "lengths", [[1], [0] * 9, [7] * 9, [2] * 8 + [1], [3, 7, 1, 0, 5, 1, 2] * 4]
)
def test_shared_padding_preserves_logits_and_gradients(small, lengths):
    weights = small[0]
    x = make_padded_batch(lengths, slots=7)
    x[-2, :, 0] = 0
    grad_logits = np.random.default_rng(5).normal(size=len(lengths))
    forward = network.ForwardPass(weights, x, 0.0, np.random.default_rng(3))
    assert forward.logits == pytest.approx(
        [compute_logit(weights, list(sequence.T)) for sequence in x.T], abs=1e-12
    )

    for name, gradient in forward.gradients(grad_logits).items():
        delta = 1e-6 * np.random.default_rng(6).normal(size=gradient.shape)
        plus, minus = (
            network.ForwardPass(weights | {name: weights[name] + step}, x).logits
            for step in (delta, -delta)
        )
        assert 2 * (gradient * delta).sum() == pytest.approx(
            grad_logits @ (plus - minus), rel=1e-5, abs=1e-13
        )


@pytest.mark.parametrize("forget_bias", [-3, 0, 6])
def test_float32_gradients_match_float64_across_forget_biases(forget_bias):
    weights = network.init_weights(3, 16, seed=1)
    x = make_padded_batch([100, 5, 60, 30] * 5, slots=100)
    for cell in ("l1", "l1_reverse"):
        weights[f"lstm.bias_hh_{cell}"][16:32] = forget_bias

    def compute_gradients(dtype):
        params = {name: tensor.astype(dtype) for name, tensor in weights.items()}
        return network.ForwardPass(
            params, x.astype(dtype), 0.3, np.random.default_rng(3)
        ).gradients(np.ones(20, dtype))

    float32_gradients = compute_gradients(np.float32)
    for name, expected in compute_gradients(np.float64).items():
        assert (
            np.abs(float32_gradients[name] - expected).max()
            < 1e-5 * np.abs(expected).max()
        )


def test_gradient_reaches_mid_sequence_with_high_forget_bias():
    weights = network.init_weights(3, 16, seed=1)
    x = np.zeros((200, 3, 1), np.float32)
    x[100, 0] = 1
    for cell, forget_bias in {
        "l0": -9,
        "l0_reverse": -9,
        "l1": 4,
        "l1_reverse": 4,
    }.items():
        weights[f"lstm.bias_hh_{cell}"][16:32] = forget_bias
    gradients = network.ForwardPass(
        weights, x, 0.0, np.random.default_rng(3)
    ).gradients(np.ones(1, np.float32))
    assert np.abs(gradients["lstm.weight_ih_l0"][:, 0]).max() > 1e-7


def test_dropout_matches_rate_and_preserves_mean(small):
    weights, _ = small
    mask = network.ForwardPass(
        weights, np.ones((50, 3, 100)), 0.3, np.random.default_rng(0)
    ).between_mask
    assert ((mask == 0).mean(), mask.mean()) == pytest.approx((0.3, 1.0), abs=0.02)


def test_weighted_batch_loss():
    loss, _ = network.loss_and_gradient(
        np.array([0.0, 2.0, -1.0]), np.array([1, 0, 1]), pos_weight=3.0
    )
    assert loss == pytest.approx(2.715385)


def test_two_adam_steps():
    weights, first_moments, second_moments = ({"w": np.zeros(1)} for _ in range(3))
    for step, gradient in enumerate([2.0, -1.0], 1):
        network.adam_step(
            weights,
            first_moments,
            second_moments,
            {"w": np.array([gradient])},
            step,
            rate=0.1,
        )
    second_update = (0.08 / 0.19) / np.sqrt((0.999 * 0.004 + 0.001) / (1 - 0.999**2))
    assert weights["w"].item() == pytest.approx(-0.1 - 0.1 * second_update)


def test_parallel_directions_give_bitwise_identical_gradients():
    weights = network.init_weights(9, 64, 1)
    x = np.random.default_rng(2).random((40, 9, 64), np.float32)
    x[:25, :, ::2] = 0

    def compute_gradients(executor) -> dict[str, bytes]:
        forward = network.ForwardPass(
            weights, x, 0.3, np.random.default_rng(3), executor
        )
        return {
            name: tensor.tobytes()
            for name, tensor in forward.gradients(forward.logits).items()
        }

    with ThreadPoolExecutor(1) as pool:
        executor = MagicMock(wraps=pool)
        assert (
            compute_gradients(executor) == compute_gradients(None)
            and executor.submit.call_count == 4
        )


def test_full_size_step_peak_memory_is_under_one_megabyte_per_account():
    weights = network.init_weights(57, 64, 1)
    x = np.ones((100, 57, 64), np.float32)
    tracemalloc.start()
    try:
        forward = network.ForwardPass(weights, x, 0.3, np.random.default_rng(3))
        forward.gradients(forward.logits)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 64 << 20


def test_matmul_buffers_are_cache_line_aligned(monkeypatch):
    weights = network.init_weights(9, 16, 1)
    offsets = []
    matmul = np.matmul

    def matmul_spy(left, right, out):
        offsets.extend(
            value % 64
            for array in (right, out)
            for value in (array.ctypes.data, array.strides[-2])
        )
        return matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    forward = network.ForwardPass(
        weights, np.ones((5, 9, 32), np.float32), 0.3, np.random.default_rng(3)
    )
    forward.gradients(forward.logits)
    assert set(offsets) == {0}


@pytest.mark.parametrize("slots", [1, 3, 4, 61, 100])
def test_worker_thread_batches_matmul_calls_and_preserves_gradients(monkeypatch, slots):
    weights = network.init_weights(3, 16, 1)
    x = make_padded_batch([100, 5, 60, 30] * 5, slots).astype(np.float32)
    threads, matmul = [], np.matmul

    def matmul_spy(*operands):
        threads.append(threading.current_thread())
        return matmul(*operands)

    def compute_gradients(executor) -> dict[str, bytes]:
        forward = network.ForwardPass(
            weights, x, 0.3, np.random.default_rng(3), executor
        )
        return {
            name: tensor.tobytes()
            for name, tensor in forward.gradients(forward.logits).items()
        }

    monkeypatch.setattr(np, "matmul", matmul_spy)
    with ThreadPoolExecutor(1) as pool:
        assert compute_gradients(pool) == compute_gradients(None)
    assert (
        0
        < sum(thread is not threading.current_thread() for thread in threads)
        <= max(3, slots)
    )
