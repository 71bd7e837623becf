"""Text preprocessing for language model training: extract, filter, deduplicate, score, mix and pack.

Operators take and return DataFrames. Documents have an integer ``doc_id`` column and a ``text``
column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
