"""Operators that prepare text, page and vector tables for training language models.

Helpers that run inside Python workers are pickled by value, so executors need only numpy,
pandas and pyarrow, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
