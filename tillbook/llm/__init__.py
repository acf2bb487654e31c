"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and `queries` applies them to the stored tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
