"""Text corpus and embedding preprocessing for language model training.

No other jobsieve module imports this package. Its operators take DataFrames; `queries` applies them
to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
