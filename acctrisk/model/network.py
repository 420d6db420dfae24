"""The classifier's forward and backward passes for one mini-batch, run inside a Spark task.

The network has two bidirectional LSTM layers and a two-layer head that outputs one logit. Arrays have shape
(time step, feature, account), so every gate is a contiguous block computed by one small matrix product.
"""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import Executor
from itertools import repeat

import numpy as np

Tensors = dict[str, np.ndarray]

ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# Matrix products are fastest when the batch size is a multiple of this.
_WIDTH_STEP = 8
_CACHE_LINE = 64
# Time steps per weight-gradient call, small enough for the results to fit in the CPU cache.
_SLOTS_PER_CALL = 4


def tensor_shapes(width: int, units: int) -> dict[str, tuple[int, ...]]:
    """Return each tensor's shape (outputs x inputs) by name, for event vectors of ``width`` features."""
    shapes = {}
    for cell, input_size in (
        ("l0", width),
        ("l0_reverse", width),
        ("l1", 2 * units),
        ("l1_reverse", 2 * units),
    ):
        shapes[f"lstm.weight_ih_{cell}"] = (4 * units, input_size)
        shapes[f"lstm.weight_hh_{cell}"] = (4 * units, units)
        shapes[f"lstm.bias_ih_{cell}"] = shapes[f"lstm.bias_hh_{cell}"] = (4 * units,)
    return shapes | {
        "fc1.weight": (units, 2 * units),
        "fc1.bias": (units,),
        "fc2.weight": (1, units),
        "fc2.bias": (1,),
    }


def init_weights(width: int, units: int, seed: int) -> Tensors:
    """Initialize weights uniformly within +/- 1/sqrt(units), or +/- 1/sqrt(fan_in) for the head."""
    rng = np.random.default_rng(seed)
    weights = {}
    for name, shape in tensor_shapes(width, units).items():
        bound = (2 * units if name.startswith("fc1") else units) ** -0.5
        weights[name] = rng.uniform(-bound, bound, shape).astype(np.float32)
    return weights


class _LSTMCell:
    """One LSTM cell's recurrent weights, input weights and summed biases, fused into a single ``matrix``."""

    def __init__(self, weights: Tensors, name: str):
        self.names = [
            f"lstm.{param}_{name}"
            for param in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        ]
        w_ih, w_hh, b_ih, b_hh = (weights[tensor_name] for tensor_name in self.names)
        self.matrix = np.column_stack([w_hh, w_ih, b_ih + b_hh])
        self.units = w_hh.shape[1]
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call computes all four gates and never overflows.
        self.halved = (
            self.matrix.reshape(4, self.units, -1)
            * np.array([0.5, 0.5, 1, 0.5], w_hh.dtype)[:, None, None]
        )

    def zero_gradient(self) -> np.ndarray:
        """Allocate a zeroed per-gate gradient buffer for ``matrix``, with rows padded to whole cache lines."""
        line_items = _CACHE_LINE // self.matrix.itemsize
        return _aligned_array(
            (4, self.units, math.ceil(self.matrix.shape[1] / line_items) * line_items),
            self.matrix.dtype,
            0,
        )

    def tensors(self, d_matrix: np.ndarray) -> Tensors:
        """Split a fused gradient buffer into gradients keyed by tensor name."""
        grad = d_matrix.reshape(4 * self.units, -1)[:, : self.matrix.shape[1]]
        units = self.units
        return dict(
            zip(
                self.names,
                (grad[:, units:-1], grad[:, :units], grad[:, -1], grad[:, -1]),
            )
        )


class _UnrolledLSTM:
    """An LSTM cell unrolled over ``x`` from the hidden and cell states in ``start``. ``h`` holds each step's output.

    The loops over time steps avoid allocation by reusing a few buffers that stay in the CPU cache.
    """

    def __init__(
        self, cell: _LSTMCell, x: np.ndarray, keep: bool, start: Sequence = (0, 0)
    ):
        (seq_len, _, batch), units, dtype = x.shape, cell.units, x.dtype
        outputs = _aligned_array((seq_len + 1, units, batch), dtype)
        self.cell = cell
        self.x = x
        self.h_before = outputs[:-1]
        self.h = outputs[1:]
        self.reached = seq_len
        self.gates = _aligned_array((seq_len if keep else 1, 4, units, batch), dtype)
        self.c = _aligned_array((seq_len + 1 if keep else 1, units, batch), dtype)
        inputs = _aligned_array((cell.matrix.shape[1], batch), dtype, 1)
        scratch = _aligned_array((units, batch), dtype)
        h_prev = outputs[0]
        c_prev = self.c[0]
        half = np.array(0.5, dtype)
        h_prev[:], c_prev[:] = start
        buffers = (
            zip(self.gates, self.c[1:]) if keep else repeat((self.gates[0], c_prev))
        )
        for x_t, h, (gates, c) in zip(x, self.h, buffers):
            inputs[:units], inputs[units:-1] = h_prev, x_t
            np.tanh(np.matmul(cell.halved, inputs, gates), gates)
            i = gates[0]
            f = gates[1]
            g = gates[2]
            o = gates[3]
            for sigmoid in (gates[:2], o):
                sigmoid *= half
                sigmoid += half
            np.multiply(f, c_prev, c)
            c += np.multiply(i, g, scratch)
            h_prev = np.multiply(o, np.tanh(c, scratch), h)
            c_prev = c

    def backward(
        self, d_h: np.ndarray, pool: Executor | None, to_inputs: bool = False
    ) -> tuple:
        """Return the gradient of ``x`` (if ``to_inputs``) and a callable that returns the cell's weight gradients.

        No other backward pass depends on the weight gradients, so they are computed asynchronously on any ``pool``.
        """
        if pool is not None:
            d_x, _ = self.unwind(d_h, None, to_inputs=to_inputs)
            return d_x, pool.submit(self._deferred_gradients).result
        d_matrix = self.cell.zero_gradient()
        d_x, _ = self.unwind(d_h, d_matrix, to_inputs=to_inputs)
        return d_x, lambda: self.cell.tensors(d_matrix)

    def unwind(
        self,
        d_h: np.ndarray,
        d_matrix: np.ndarray | None,
        d_end: Sequence = (0, 0),
        to_inputs: bool = False,
    ) -> tuple:
        """Backpropagate through time and return the gradients of ``x`` and ``start``.

        Weight gradients are accumulated into ``d_matrix`` if given. ``d_end`` is the gradient of the final state.
        ``d_h`` may cover only the last time steps. For earlier steps, backpropagation stops once the gradient is within
        the rounding error of ``d_h``. From step ``reached`` onwards, ``gates`` is overwritten with the gate gradients.
        """
        (seq_len, units, batch), dtype = self.h.shape, d_h.dtype
        w_transposed = np.ascontiguousarray(
            self.cell.matrix[:, : -1 if to_inputs else units].T
        )
        d_x = _aligned_array((seq_len, len(w_transposed) - units, batch), dtype)
        d_inputs = _aligned_array((len(w_transposed), batch), dtype)
        # Split the rows into blocks small enough for BLAS to skip repacking its operands.
        w_transposed = w_transposed.reshape(-1, math.gcd(units, 32), 4 * units)
        d_out = d_inputs[:units]
        d_blocks = d_inputs.reshape(len(w_transposed), -1, batch)
        (d_c, scratch), (complements, factors) = _aligned_array(
            (2, units, batch), dtype
        ), _aligned_array((2, 4, units, batch), dtype)
        factor_i, factor_f, factor_g, factor_o = factors
        accumulate = None if d_matrix is None else self._adder(d_matrix, 1)
        d_out[:], d_c[:] = d_end
        one = np.array(1, dtype)
        tolerance = np.finfo(dtype).eps * np.abs(d_h[0]).max()
        for t in reversed(range(seq_len)):
            if seq_len - t <= len(d_h):
                d_out += d_h[t - seq_len]
            elif (
                d_c.max() <= tolerance
                and np.abs(d_c).max() <= tolerance
                and np.abs(d_out).max() <= tolerance
            ):
                d_x[: t + 1] = 0
                break
            self.reached, gates, h = t, self.gates[t], self.h[t]
            i = gates[0]
            f = gates[1]
            g = gates[2]
            o = gates[3]
            np.subtract(one, gates, complements)
            np.multiply(h, np.tanh(self.c[t + 1], scratch), scratch)
            d_c += np.multiply(d_out, np.subtract(o, scratch, scratch), scratch)
            d_g = np.multiply(d_c, i, scratch)
            d_c *= f
            np.multiply(d_g, g, factor_i)
            np.multiply(d_c, self.c[t], factor_f)
            np.multiply(d_g, np.add(one, g, factor_g), factor_g)
            np.multiply(d_out, h, factor_o)
            np.matmul(
                w_transposed,
                np.multiply(complements, factors, gates).reshape(-1, batch),
                d_blocks,
            )
            d_x[t] = d_inputs[units:]
            if accumulate:
                accumulate(t)
        return d_x, (d_out, d_c)

    def _deferred_gradients(self) -> Tensors:
        d_matrix = self.cell.zero_gradient()
        seq_len = len(self.h)
        accumulate = self._adder(d_matrix, _SLOTS_PER_CALL)
        for offset in range(
            seq_len - _SLOTS_PER_CALL, self.reached - 1, -_SLOTS_PER_CALL
        ):
            accumulate(offset)
        if remainder := (seq_len - self.reached) % _SLOTS_PER_CALL:
            self._adder(d_matrix, remainder)(self.reached)
        return self.cell.tensors(d_matrix)

    def _adder(self, d_matrix: np.ndarray, count: int) -> Callable[[int], None]:
        """Return a function that accumulates the weight gradients of ``count`` backpropagated steps into ``d_matrix``.

        Steps are always added in reverse order, so that rounding is reproducible.
        """
        (_, units, batch), n_cols = self.h.shape, self.cell.matrix.shape[1]
        inputs = _aligned_array(
            (count, 1, batch, d_matrix.shape[2]), d_matrix.dtype, 1
        )[..., :n_cols]
        terms = _aligned_array((count, *d_matrix.shape), d_matrix.dtype, 0)
        h_view = inputs[:, 0, :, :units].mT
        x_view = inputs[:, 0, :, units:-1].mT
        products = terms[..., :n_cols]
        reversed_terms = list(terms[::-1])

        def accumulate(offset: int) -> None:
            block = slice(offset, offset + count)
            h_view[:], x_view[:] = self.h_before[block], self.x[block]
            np.matmul(self.gates[block], inputs, products)
            for term in reversed_terms:
                np.add(d_matrix, term, d_matrix)

        return accumulate


class _PaddedUnrolledLSTM:
    """An unrolled LSTM for left-padded sequences. Accounts still in their zero padding share one state, computed once.

    It runs in segments of increasing batch size, with accounts sorted by descending sequence length. The last account
    in each segment represents all remaining ones.
    """

    def __init__(self, cell: _LSTMCell, x: np.ndarray):
        sequence_mask = np.logical_or.accumulate(x.any(axis=1))
        self.cell = cell
        self.longest_first = np.argsort(-sequence_mask.sum(axis=0), kind="stable")
        widths = np.minimum(
            (sequence_mask.sum(axis=1) // _WIDTH_STEP + 1) * _WIDTH_STEP, x.shape[2]
        )
        self.h = _aligned_array((len(x), cell.units, x.shape[2]), x.dtype)
        self.parts = []
        ranks = np.argsort(self.longest_first)
        state = np.zeros((2, cell.units, 1), x.dtype)
        for width, offset, count in zip(
            *np.unique(widths, return_index=True, return_counts=True)
        ):
            steps = slice(offset, offset + count)
            segment_x = x[steps].take(self.longest_first[:width], axis=2)
            segment = _UnrolledLSTM(
                cell,
                segment_x,
                keep=True,
                start=np.take(state, np.arange(width), axis=2, mode="clip"),
            )
            segment.h.take(ranks, axis=2, out=self.h[steps], mode="clip")
            state = segment.h[-1], segment.c[-1]
            self.parts.append((steps, width, segment))

    def backward(self, d_h: np.ndarray, gradients: Tensors) -> None:
        """Backpropagate ``d_h`` and store the cell's weight gradients in ``gradients``."""
        d_matrix = self.cell.zero_gradient()
        d_state = np.zeros((2, *d_h.shape[1:]), d_h.dtype)
        for steps, width, segment in reversed(self.parts):
            segment_d_h = _reduce_padding_gradient(
                d_h[steps].take(self.longest_first, axis=2), width
            )
            _, d_state = segment.unwind(
                segment_d_h,
                d_matrix,
                _reduce_padding_gradient(np.asarray(d_state), width),
            )
        gradients.update(self.cell.tensors(d_matrix))


def _aligned_array(
    shape: tuple[int, ...], dtype: np.dtype, values: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-line-aligned array. NumPy's arrays may be unaligned, making vector loads span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    array = np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)
    if values is not None:
        array[:] = values
    return array


def _reduce_padding_gradient(gradient: np.ndarray, width: int) -> np.ndarray:
    """Reduce a gradient to ``width`` accounts, summing those that share the padding state into the last one."""
    if gradient.shape[-1] == width:
        return gradient
    return np.concatenate(
        [
            gradient[..., : width - 1],
            gradient[..., width - 1 :].sum(axis=-1, keepdims=True),
        ],
        axis=-1,
    )


class ForwardPass:
    """A forward pass over a batch ``x``. Passing ``random`` enables training mode, with dropout and gradients.

    An optional thread ``pool`` generates the dropout mask and accumulates one direction's weight gradients while the
    next is backpropagated. Only long calls are offloaded, since short ones would mostly contend for the GIL. Results
    are bitwise identical with or without it.
    """

    def __init__(
        self,
        weights: Tensors,
        x: np.ndarray,
        dropout: float = 0,
        random: np.random.Generator | None = None,
        pool: Executor | None = None,
    ):
        def sample_mask(*shape: int) -> np.ndarray:
            return (random.random(shape, np.float32) >= dropout) * x.dtype.type(
                1 / (1 - dropout)
            )

        self.weights = weights
        self.helper = pool
        training = random is not None
        l0, l0_reverse, l1, l1_reverse = (
            _LSTMCell(weights, name)
            for name in ("l0", "l0_reverse", "l1", "l1_reverse")
        )
        mask_future = (
            pool.submit(sample_mask, len(x), 2 * l0.units, x.shape[2])
            if training and pool is not None
            else None
        )
        # Don't share the padding state when scoring, so that even a score's rounding is independent of its batch.
        l0_forward = (
            _PaddedUnrolledLSTM(l0, x) if training else _UnrolledLSTM(l0, x, keep=False)
        )
        self.lower = l0_forward, _UnrolledLSTM(l0_reverse, x[::-1], training)
        l1_input = np.concatenate([self.lower[0].h, self.lower[1].h[::-1]], axis=1)
        if training:
            self.between_mask = (
                mask_future.result() if mask_future else sample_mask(*l1_input.shape)
            )
            l1_input *= self.between_mask
        self.upper = _UnrolledLSTM(l1, l1_input, training), _UnrolledLSTM(
            l1_reverse, l1_input[::-1], training
        )
        self.readout = np.concatenate([direction.h[-1] for direction in self.upper])
        self.hidden = np.maximum(
            weights["fc1.weight"] @ self.readout + weights["fc1.bias"][:, None], 0
        )
        if training:
            self.hidden_mask = sample_mask(*self.hidden.shape)
            self.hidden *= self.hidden_mask
        self.logits = (weights["fc2.weight"].T * self.hidden).sum(axis=0) + weights[
            "fc2.bias"
        ]

    def gradients(self, d_logits: np.ndarray) -> Tensors:
        """Backpropagate ``d_logits`` and return the gradient of every tensor. Can be called only once per pass."""
        d_hidden = (
            self.weights["fc2.weight"].T
            * d_logits
            * self.hidden_mask
            * (self.hidden > 0)
        )
        gradients = {
            "fc2.weight": (self.hidden @ d_logits)[None],
            "fc2.bias": d_logits.sum(keepdims=True),
            "fc1.weight": d_hidden @ self.readout.T,
            "fc1.bias": d_hidden.sum(axis=1),
        }
        d_readout = np.split(self.weights["fc1.weight"].T @ d_hidden, 2)
        (l0, l0_reverse), (l1, l1_reverse) = self.lower, self.upper
        del self.lower, self.upper
        d_l1_input, get_l1_grads = l1.backward(
            d_readout[0][None], self.helper, to_inputs=True
        )
        d_l1_reverse_input, get_l1_reverse_grads = l1_reverse.backward(
            d_readout[1][None], self.helper, to_inputs=True
        )
        d_l1_input += d_l1_reverse_input[::-1]
        d_l1_input *= self.between_mask
        d_forward, d_reverse = np.split(d_l1_input, 2, axis=1)
        _, get_l0_reverse_grads = l0_reverse.backward(d_reverse[::-1], self.helper)
        l0.backward(d_forward, gradients)
        return (
            gradients | get_l1_grads() | get_l1_reverse_grads() | get_l0_reverse_grads()
        )


def loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray, pos_weight: float
) -> tuple[float, np.ndarray]:
    """Return the mean class-weighted log loss of a batch and its gradient with respect to the logits."""
    sign = np.where(labels == 1, -1.0, 1.0)
    weight = np.where(labels == 1, pos_weight, 1.0) / len(labels)
    d_logits = weight * sign * (1 + np.tanh(sign * logits / 2)) / 2
    return float(weight @ np.logaddexp(0, sign * logits)), d_logits.astype(logits.dtype)


def adam_step(
    weights: Tensors,
    exp_avg: Tensors,
    exp_avg_sq: Tensors,
    gradients: Tensors,
    step: int,
    rate: float,
) -> None:
    """Update the weights and both moment estimates in place; ``step`` counts from 1."""
    beta1, beta2 = ADAM_BETAS
    for name, gradient in gradients.items():
        exp_avg[name] += (1 - beta1) * (gradient - exp_avg[name])
        exp_avg_sq[name] += (1 - beta2) * (gradient * gradient - exp_avg_sq[name])
        denom = np.sqrt(exp_avg_sq[name] / (1 - beta2**step)) + ADAM_EPSILON
        weights[name] -= rate / (1 - beta1**step) * exp_avg[name] / denom
