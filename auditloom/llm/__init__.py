"""Prepare text for language model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. They read only the
columns they reference, so other columns can have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run this package's functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
