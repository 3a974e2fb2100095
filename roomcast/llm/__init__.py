"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their task, so the cluster needs
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
