"""NumPy kernels that run inside Spark tasks, each on a bounded slice of the data.

They are pickled by value with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
