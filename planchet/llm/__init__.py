"""Text and embedding preprocessing for model training: filtering, deduplication, search, tokenization and packing.

Operators take and return DataFrames. :mod:`planchet.llm.queries` applies each to a directory of tables. Nothing else in
Planchet imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
