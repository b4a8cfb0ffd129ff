"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames and treats its input as unordered
rows of any number. Nothing outside this subpackage imports it.

Functions that run in Python tasks travel to the executors with their code, so
the library needs to be installed only where the application runs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
