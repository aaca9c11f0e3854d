"""Text corpus preparation for language model training: filtering, deduplication, counting, sharding and packing.

Operators read only their documented columns, usually ``doc_id`` and ``text``, so other columns can have any name.
Most scan their input more than once and recompute lost tasks from it, so the input should be a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
