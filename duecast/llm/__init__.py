"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator returns its input DataFrame with output columns added.
An input column with the same name as an output column is replaced; all other columns pass through,
regardless of name. Intermediate tables are written under ``spark.checkpoint.dir``, so losing an
executor only reruns its in-flight tasks. Nothing else in duecast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not duecast itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
