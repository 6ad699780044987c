"""Monthly trade series on Spark: ingestion, star schema, validation and disruption analysis."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
