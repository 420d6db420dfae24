"""Rank bank accounts by fraud risk from their transfers, on Spark."""

from acctrisk.errors import InputError
from acctrisk.settings import Settings

__all__ = ["InputError", "Settings"]
