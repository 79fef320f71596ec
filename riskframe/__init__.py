"""Build, validate, run and explain credit-default models on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers that run inside tasks by value, so executors don't need this package installed.
# Those helpers must import the functions they call by name; referencing a module would serialize all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
