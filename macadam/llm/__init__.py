"""Operators that prepare LLM training data from crawled pages, documents and chats.

Nothing else in the library imports this package. Its operators expect ``doc_id`` and ``text``
columns. Other columns pass through unless overwritten by an output column of the same name. Rows
with the same ID and text are treated as one document and get the same result; only near-duplicate
removal collapses them into one row.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
