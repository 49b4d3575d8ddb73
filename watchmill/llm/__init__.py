"""Text corpus preparation for model training: filtering, deduplication, redaction and packing.

Operators read only their documented columns. Row-level operators return a result for every row,
regardless of its id. Operators that work across rows first deduplicate their input with
``tables.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
