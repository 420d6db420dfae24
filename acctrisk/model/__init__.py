"""The sequence classifier: distributed training, scoring and experiments."""
