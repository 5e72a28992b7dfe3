"""Operators that turn a text corpus into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. Any module referenced by executor code is
# serialized in full, so it must not import from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
