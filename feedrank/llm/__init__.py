"""Preparation of text corpora for language-model training.

Functions that run in Python workers are sent along with the job, so that
executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
