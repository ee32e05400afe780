"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents, conversations or
benchmark items. ``queries`` applies them with production parameters.

Functions that run inside Python tasks are shipped to the executors by value,
so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
