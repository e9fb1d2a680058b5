"""Text corpus preparation for LLM training: filtering, deduplication, redaction and mixing.

This package depends on the library's shared helpers; nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
