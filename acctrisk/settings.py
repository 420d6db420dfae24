"""Settings for a training and scoring run."""

from dataclasses import asdict, dataclass

from acctrisk.errors import InputError
from acctrisk.schema import FEATURE_GROUPS

_COUNT_FIELDS = (
    "max_sequence_length",
    "lstm_units",
    "batch_size",
    "early_stopping_patience",
    "replicas",
    "steps_per_sync",
)


@dataclass(frozen=True)
class Settings:
    """Immutable run configuration. Override fields with ``dataclasses.replace``.

    ``n_to_predict_positive`` is the number of accounts to flag and ``epochs`` the maximum number of training epochs.
    ``replicas`` is the number of model replicas trained in parallel, and ``steps_per_sync`` the approximate maximum
    number of Adam steps before they are averaged. Neither is derived from the cluster or the data, so the same
    settings reproduce the same model on any cluster. Increase ``replicas`` to make use of a large cluster.
    """

    n_to_predict_positive: int = 200
    max_sequence_length: int = 100
    lstm_units: int = 64
    dropout_rate: float = 0.3
    epochs: int = 200
    batch_size: int = 64
    learning_rate: float = 0.001
    validation_split: float = 0.15
    early_stopping_patience: int = 30
    feature_groups: tuple[str, ...] = FEATURE_GROUPS
    seed: int = 42
    replicas: int = 4
    steps_per_sync: int = 128

    def __post_init__(self):
        rules = {
            f"{name} must be at least 1": getattr(self, name) >= 1
            for name in _COUNT_FIELDS
        } | {
            "epochs must be at least 3": self.epochs >= 3,
            "n_to_predict_positive must not be negative": self.n_to_predict_positive
            >= 0,
            "dropout_rate must be at least 0 and below 1": 0 <= self.dropout_rate < 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "validation_split must lie between 0 and 1": 0 < self.validation_split < 1,
            f"feature_groups must be one or more of {', '.join(FEATURE_GROUPS)}": (
                set() < set(self.feature_groups) <= set(FEATURE_GROUPS)
            ),
            "seed must not be negative": self.seed >= 0,
        }
        violations = [message for message, is_valid in rules.items() if not is_valid]
        if violations:
            raise InputError("; ".join(violations))

    def as_record(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self) | {"feature_groups": list(self.feature_groups)}


DEFAULTS = Settings()
