"""Operators that turn raw text into training data for language models.

Nothing else in issuetrail depends on this package. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
