"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and the job that
applies it to a folder of tables. Nothing else in the library imports them.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the task, so executors need
# numpy, pandas and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
