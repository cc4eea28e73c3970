"""Corpus operators for preparing training data at scale.

Functions of this package that run inside tasks travel with the job, so
executors need the third-party libraries but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
