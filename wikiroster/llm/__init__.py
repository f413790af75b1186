"""Operators that prepare text corpora for language-model training.

Functions that run in Python workers are shipped to them by value, so a cluster
needs only the third-party packages they use (numpy, pyarrow and the like).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
