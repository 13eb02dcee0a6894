"""Operators for preparing language-model training text.

Functions that run inside Spark tasks travel with the tasks themselves, so
executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
