"""Operators that prepare text corpora for language-model training.

Functions that run in Python workers travel with their tasks, so executors need
the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
