"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns. Reporting operators read only these two, and
operators that filter or edit documents return exactly their input columns, so additional columns
may have any name. Null text is treated as an empty string, and an empty table produces an empty
result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
