"""Operators that turn a web crawl into LLM training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
