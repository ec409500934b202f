"""Statistical models fitted to the registration data.

Spark first aggregates the rows into one short time series per state, maker or model. Iterative fits
then run on each series inside a task, with the series length bounded by the calendar's date range.
"""

import sys

from pyspark import cloudpickle

# Pickle the fitting functions by value, so executors need numpy and pandas but do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
