"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with a `doc_id` (bigint) and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
