"""Prepare a text corpus for language model training.

Each operator is a module of functions that take DataFrames and return DataFrames or write files.
Documents need a ``text`` column, plus a ``doc_id`` if the result identifies individual documents.
Operators that add columns overwrite any of the same name and preserve the rest; their intermediate
columns never collide with input columns. Inputs may be scanned more than once, so they must be
deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
