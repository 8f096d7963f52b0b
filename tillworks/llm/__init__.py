"""Prepare language model training data from a corpus of web pages and documents.

Operators take and return DataFrames. They expect ``doc_id`` and ``text`` columns and treat null text as an
empty string. Operators that add columns preserve the input columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
