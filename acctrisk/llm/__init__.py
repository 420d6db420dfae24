"""Operators that turn raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need its dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
