"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Documents are rows with an integer `doc_id` and a `text`. Other columns may have any name: operators that add a
column overwrite any existing column of that name, and filter-only operators leave all columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
