"""Operators that turn a table of documents into training data for language models.

The warehouse does not depend on this package. All operators follow these conventions:

- They read only the columns they name. When input columns are passed through, an output column
  overwrites any input column of the same name, and all other columns are returned unchanged.
- Intermediate results are written to the shared checkpoint directory, so executor loss only
  causes task retries.
- Input may be evaluated more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
