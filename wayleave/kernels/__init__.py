"""Array kernels that run inside Spark tasks, on data already partitioned by the operators."""

import sys

from pyspark import cloudpickle

# Serialize the kernels with the tasks that call them, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
