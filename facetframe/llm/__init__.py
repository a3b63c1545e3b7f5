"""LLM training data preparation: extraction, filtering, deduplication, scrubbing, mixing and packing.

Each module listed in the README provides one operator that takes DataFrames and returns a DataFrame. Its docstring
describes how it handles nulls, duplicate rows and column name collisions. :mod:`~facetframe.llm.queries` applies the
operators to whole tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
