"""Operators that turn raw web text into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column; see ``documents`` for edge case handling. Nothing else
in loanloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
