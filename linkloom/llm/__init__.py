"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its task functions are pickled by value and
shipped with each job, so executors need numpy, pyarrow and xxhash but do not need linkloom installed.
"""

from pyspark import cloudpickle

import linkloom

cloudpickle.register_pickle_by_value(linkloom)
