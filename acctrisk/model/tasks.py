"""Per-partition training and scoring. Sequences are streamed, with one dense mini-batch in memory at a time."""

import ctypes
import math
from collections.abc import Iterator, Mapping
from concurrent.futures import Executor, ThreadPoolExecutor
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acctrisk.model import network
from acctrisk.model.network import Tensors

Batches = Iterator[pa.RecordBatch]

# Scoring batches are always padded to this size, so each score depends only on its own sequence.
SCORING_BATCH = 64

# Amounts are clipped to the float32 range. Overflowing to infinity would produce NaN gradients.
_LARGEST_INPUT = float(np.finfo(np.float32).max)

# Training state is serialized as binary chunks, which Spark copies in bulk rather than element by element.
_PACKED = "<f4"
_SMALLEST_CHUNK = 1024
# Chunks are sized so that one chunk, across all replicas, holds about this many values.
_AVERAGED_NUMBERS = 1 << 19
# Lane ID reserved for a model's state, which precedes its account rows.
STATE = -1
# Each output row of a pass is either a state chunk or, together with ``acct`` and ``label``, a score.
PASS_COLUMNS = (
    "model string, chunk long, values binary, replica long, accounts long, "
    "logit double, train_loss double, pos_weight double"
)
# Fields of a packed sequence: each step's amount, its number of active one-hot features, and their indices.
_STEP_PARTS = {"amounts": _PACKED, "counts": "<i4", "ones": "<i4"}
PACKED_STEPS = ", ".join(f"{name} binary" for name in _STEP_PARTS)

# The glibc option IDs of M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, mapped to their values in bytes.
_HEAP_OPTIONS = {-1: 128 << 20, -3: 32 << 20}


class PassSpec(NamedTuple):
    """Parameters for one model's pass: train on a ``share`` of an ``epoch``, up to averaging round ``sync``."""

    settings: dict
    width: int
    pos_weight: float
    start: Tensors | None
    epoch: int
    sync: int
    share: float
    has_spare_core: bool = False


class TrainingState:
    """A model's training state, as views into the flat ``numbers`` array. Empty ``chunks`` give the initial state.

    Holds the weights, Adam's two moments and step count, and the current ``epoch`` with its running mean ``loss``.
    """

    def __init__(self, chunks: list[bytes], turn: PassSpec):
        units = turn.settings["lstm_units"]
        shapes = network.tensor_shapes(turn.width, units)
        offsets = np.cumsum([*map(math.prod, shapes.values())])
        restored = np.frombuffer(bytearray().join(chunks), _PACKED)
        self.numbers = restored if chunks else np.zeros(3 * offsets[-1] + 3, _PACKED)
        self.weights, self.means, self.squares = (
            {
                name: flat.reshape(shapes[name])
                for name, flat in zip(shapes, np.split(section, offsets))
            }
            for section in np.split(self.numbers[:-3], 3)
        )
        self.step, self.epoch, self.loss = np.split(self.numbers[-3:], 3)
        if not chunks:
            initial_weights = turn.start or network.init_weights(
                turn.width, units, turn.settings["seed"]
            )
            for name, tensor in self.weights.items():
                tensor[:] = initial_weights[name]


def tensors_to_batch(tensors: Tensors) -> pa.RecordBatch:
    """Convert tensors to a record batch of ``tensor_name``, ``dims`` and row-major ``weights``."""
    return pa.record_batch(
        {
            "tensor_name": list(tensors),
            "dims": pa.array(
                [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [tensor.ravel() for tensor in tensors.values()], pa.list_(pa.float32())
            ),
        }
    )


def score_partition(batches: Batches, weights: Tensors, length: int) -> Batches:
    """Score each row, replacing its ``steps`` with a ``logit``."""
    for batch in _rebatch(batches, SCORING_BATCH):
        logits = network.ForwardPass(
            weights, _to_dense(batch["steps"], weights, length, SCORING_BATCH)
        ).logits
        yield batch.append_column(
            "logit", pa.array(logits[: len(batch)], pa.float64())
        ).drop_columns("steps")


def embed_partition(batches: Batches, weights: Tensors, length: int) -> Batches:
    """Replace each row's ``steps`` with its embedding ``vector``, the recurrent output that feeds the head."""
    for batch in _rebatch(batches, SCORING_BATCH):
        readout = network.ForwardPass(
            weights, _to_dense(batch["steps"], weights, length, SCORING_BATCH)
        ).readout
        yield batch.append_column(
            "vector", pa.array(list(readout.T[: len(batch)]))
        ).drop_columns("steps")


def pack_partition(batches: Batches) -> Batches:
    """Pack each row's ``steps`` into binary fields. The other tasks accept both packed and unpacked steps."""
    for batch in filter(len, batches):
        lengths, amounts, counts, ones = _flatten_sequences(batch["steps"])
        offsets = np.r_[0, np.cumsum(lengths)]
        fields = (
            (amounts, offsets),
            (counts, offsets),
            (ones, np.r_[0, np.cumsum(counts)][offsets]),
        )
        packed = []
        for (values, bounds), dtype in zip(fields, _STEP_PARTS.values()):
            packed.append(
                pa.array(
                    [
                        values[start:end].astype(dtype).tobytes()
                        for start, end in pairwise(bounds)
                    ]
                )
            )
        yield batch.drop_columns("steps").append_column(
            "steps", pa.StructArray.from_arrays(packed, list(_STEP_PARTS))
        )


def run_lanes(
    batches: Batches, turns: Mapping[str, PassSpec], schema: pa.Schema
) -> Batches:
    """Train or score each lane in a partition. Every lane starts from its own copy of the model's state."""
    _configure_allocator()
    state_chunks = {}
    for (model, lane), group in _iter_groups(batches, "lane"):
        if lane == STATE:
            state_chunks = {
                model: [
                    chunk for batch in group for chunk in batch["values"].to_pylist()
                ]
            }
            continue
        spec = turns[model]
        state = TrainingState(state_chunks.get(model, []), spec)
        results = (
            _train(state, group, spec, lane)
            if lane < spec.settings["replicas"]
            else _score(state, group, spec)
        )
        for records in results:
            yield pa.RecordBatch.from_pylist(
                [record | {"model": model} for record in records], schema
            )


def average_chunks(batches: Batches, schema: pa.Schema) -> Batches:
    """Average each state chunk across replicas, weighted by account count. Score rows pass through unchanged.

    Floating-point rounding depends on the order of the replicas.
    """
    for (model, chunk_id), group in _iter_groups(batches, "chunk"):
        if chunk_id is None:
            yield from group
            continue
        weighted_sum, n_accounts = 0.0, 0
        for row in (row for batch in group for row in batch.to_pylist()):
            weighted_sum += np.frombuffer(row["values"], _PACKED) * np.float64(
                row["accounts"]
            )
            n_accounts += row["accounts"]
        averaged = {
            "model": model,
            "chunk": chunk_id,
            "values": (weighted_sum / n_accounts).astype(_PACKED).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([averaged], schema)


def _train(
    state: TrainingState, accounts: Batches, turn: PassSpec, replica: int
) -> Iterator[list[dict]]:
    """Run one Adam step per mini-batch, then yield the updated state in chunks."""
    settings, n_accounts, total_loss = turn.settings, 0, 0.0
    # Seed by averaging round and replica so that task retries are deterministic.
    rng = np.random.default_rng([settings["seed"], turn.sync, replica])

    def train_step(batch: pa.RecordBatch, pool: Executor | None) -> float:
        x = _to_dense(
            batch["steps"], state.weights, settings["max_sequence_length"], len(batch)
        )
        forward = network.ForwardPass(
            state.weights, x, settings["dropout_rate"], rng, pool
        )
        loss, grad_logits = network.loss_and_gradient(
            forward.logits, batch["label"].to_numpy(), turn.pos_weight
        )
        state.step += 1
        moments = (state.means, state.squares)
        gradients = forward.gradients(grad_logits)
        network.adam_step(
            state.weights,
            *moments,
            gradients,
            state.step.item(),
            settings["learning_rate"],
        )
        return loss

    with ThreadPoolExecutor(1) as pool:
        for batch in _rebatch(accounts, settings["batch_size"]):
            loss = train_step(batch, pool if turn.has_spare_core else None)
            n_accounts, total_loss = n_accounts + len(batch), total_loss + loss * len(
                batch
            )
    state.loss[:] = (
        state.loss if state.epoch == turn.epoch else 0
    ) + turn.share * total_loss / n_accounts
    state.epoch[:] = turn.epoch
    chunk_size = max(_SMALLEST_CHUNK, _AVERAGED_NUMBERS // settings["replicas"])
    chunks = enumerate(
        np.split(state.numbers, range(chunk_size, len(state.numbers), chunk_size))
    )
    yield [
        {
            "chunk": i,
            "values": chunk.tobytes(),
            "replica": replica,
            "accounts": n_accounts,
        }
        for i, chunk in chunks
    ]


def _score(
    state: TrainingState, accounts: Batches, turn: PassSpec
) -> Iterator[list[dict]]:
    """Score held-out accounts. ``train_loss`` is NaN if training has diverged."""
    metrics = {
        "train_loss": (
            state.loss.item() if np.isfinite(state.numbers).all() else math.nan
        )
    }
    metrics["pos_weight"] = turn.pos_weight
    for batch in score_partition(
        accounts, state.weights, turn.settings["max_sequence_length"]
    ):
        yield [
            row | metrics
            for row in batch.select(["acct", "label", "logit"]).to_pylist()
        ]


def _iter_groups(batches: Batches, key_column: str) -> Iterator[tuple[tuple, Batches]]:
    """Lazily group consecutive rows by ``model`` and ``key_column``."""

    def split_by_key() -> Batches:
        for batch in filter(len, batches):
            keys = np.stack(
                [
                    batch["model"].dictionary_encode().indices,
                    batch[key_column].fill_null(-1),
                ]
            )
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_by_key(),
        lambda batch: (batch["model"][0].as_py(), batch[key_column][0].as_py()),
    )


def _configure_allocator() -> None:
    """Tune malloc to reuse buffers across mini-batches. Remapping them can take a third of a step's time."""
    if mallopt := getattr(ctypes.pythonapi, "mallopt", None):
        for option, size in _HEAP_OPTIONS.items():
            mallopt(option, size)


def _rebatch(batches: Batches, size: int) -> Batches:
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _flatten_sequences(sequences: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the lengths of packed or unpacked sequences, followed by one flat array per ``_STEP_PARTS`` field."""
    if pa.types.is_struct(sequences.type):
        fields = {name: sequences.field(name).to_pylist() for name in _STEP_PARTS}
        lengths = np.array([*map(len, fields["amounts"])]) // np.dtype(_PACKED).itemsize
        return lengths, *(
            np.frombuffer(b"".join(fields[name]), dtype)
            for name, dtype in _STEP_PARTS.items()
        )
    steps = sequences.flatten()
    amounts = (
        steps.field("amount_z")
        .fill_null(0)
        .to_numpy()
        .clip(-_LARGEST_INPUT, _LARGEST_INPUT)
    )
    ones = steps.field("ones")
    return (
        sequences.value_lengths().to_numpy(),
        amounts,
        ones.value_lengths().to_numpy(),
        ones.flatten().to_numpy(),
    )


def _to_dense(
    sequences: pa.Array, weights: Tensors, length: int, batch: int
) -> np.ndarray:
    """Convert sparse sequences to a dense (slot, feature, account) array, left-padded with zeros."""
    x = np.zeros((length, weights["lstm.weight_ih_l0"].shape[1], batch), np.float32)
    lengths, amounts, counts, ones = _flatten_sequences(sequences)
    if lengths.max() > length:
        raise ValueError(
            f"a sequence has {lengths.max()} steps, but the model reads {length}"
        )
    account_idx = np.repeat(np.arange(len(lengths)), lengths)
    slot_idx = length + np.arange(len(amounts)) - np.cumsum(lengths)[account_idx]
    x[slot_idx, 0, account_idx] = amounts
    x[np.repeat(slot_idx, counts), ones, np.repeat(account_idx, counts)] = 1
    return x
