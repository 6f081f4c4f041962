"""Operators that prepare a text corpus for training a language model. Nothing else in Millbook depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
