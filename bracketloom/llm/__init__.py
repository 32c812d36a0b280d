"""Operators that turn raw documents into training data for language models.

Spark handles partitioning, shuffles and fault tolerance; NumPy processes one bounded batch at a time
within each task. Operators read only the columns they name, so extra columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
