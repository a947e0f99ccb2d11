"""Operators that prepare text collections for language-model training.

Functions of this subpackage travel to the executors by value, with the job that
calls them, so the executors need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
