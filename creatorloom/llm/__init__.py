"""Operators that turn collected text into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value with each
job, so executors need NumPy, PyArrow, xxhash, zstandard and tokenizers, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
