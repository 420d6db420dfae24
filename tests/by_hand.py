"""Naive double-precision reference implementation of the classifier, used to verify the production one."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from acctrisk.queries.features_sql import CLEAN_EVENTS
from tests.support import run_sql


def sigmoid(value):
    return np.exp(-np.logaddexp(0, -value))


def compute_logit(weights: dict, vectors: list) -> float:
    """Compute the logit for one sequence of dense vectors."""

    def run_lstm(layer_name, inputs):
        w_ih, w_hh, b_ih, b_hh = (
            weights[f"lstm.{param_name}_{layer_name}"]
            for param_name in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        )
        h = c = np.zeros(w_hh.shape[1])
        for x in inputs:
            i, f, g, o = np.split(w_ih @ x + b_ih + w_hh @ h + b_hh, 4)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h

    l0_outputs = [
        np.concatenate(pair)
        for pair in zip(
            run_lstm("l0", vectors), [*run_lstm("l0_reverse", vectors[::-1])][::-1]
        )
    ]
    readout = np.concatenate(
        [
            [*run_lstm("l1", l0_outputs)][-1],
            [*run_lstm("l1_reverse", l0_outputs[::-1])][-1],
        ]
    )
    hidden = np.maximum(weights["fc1.weight"] @ readout + weights["fc1.bias"], 0)
    return (weights["fc2.weight"] @ hidden + weights["fc2.bias"]).item()


class SavedModel:
    """A saved model loaded from a directory, along with each account's ordered, cleaned events."""

    def __init__(self, data_dir: str):
        self.features = (
            pq.read_table(f"{data_dir}/saved_features.parquet")
            .sort_by("feature_index")
            .to_pylist()
        )
        tensors = pq.read_table(f"{data_dir}/saved_weights.parquet").to_pylist()
        self.weights = {
            row["tensor_name"]: np.reshape(row["weights"], row["dims"])
            for row in tensors
        }
        self.histories = defaultdict(list)
        for event in run_sql(
            f"FROM ({CLEAN_EVENTS}) WHERE acct IS NOT NULL ORDER BY pos", data_dir
        ).to_pylist():
            self.histories[event["acct"]].append(event)

    def probability(
        self, events: list[dict], ablated_group: str | None = None
    ) -> float:
        def encode_feature(event, feature):
            group = feature["source_column"]
            if group == ablated_group:
                return 0.0
            if group == "txn_amt":
                return (event["amount"] - feature["amount_mean"]) / feature[
                    "amount_std"
                ]
            return float(event[group] == feature["category"])

        vectors = [
            np.array([encode_feature(event, feature) for feature in self.features])
            for event in events[-100:]
        ]
        return float(
            sigmoid(
                compute_logit(
                    self.weights,
                    [np.zeros(len(self.features))] * (100 - len(vectors)) + vectors,
                )
            )
        )
