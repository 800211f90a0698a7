"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own docstring; ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
