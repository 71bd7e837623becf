"""Statistical sales models.

Spark aggregates the fact rows into bounded-size summaries, and NumPy operates only on those.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
