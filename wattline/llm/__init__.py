"""Operators that prepare text, pages, vectors and conversations for training language models.

Functions of this package run inside Python workers. They travel there inside the task, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
