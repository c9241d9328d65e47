"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames; ``jobs`` applies them to stored
tables. Operators read only the columns they name, so other columns of any
name pass by without clashes.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
