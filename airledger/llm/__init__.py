"""Prepare text corpora for language-model training: extract, filter, deduplicate, redact, format and pack.

Nothing else in the library imports this package. Operators that annotate rows preserve the input columns,
overwriting any that share a name with an output column. Other operators return only their documented columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
