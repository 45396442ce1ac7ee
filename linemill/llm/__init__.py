"""Operators that prepare training data for language models.

Nothing else in Linemill imports this package. :mod:`linemill.llm.queries` applies the operators to
stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
