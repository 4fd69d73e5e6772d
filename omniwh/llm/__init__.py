"""Operators that turn raw web text into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; shipping them by value means
# that the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
