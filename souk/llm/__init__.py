"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or web pages and
the job that applies it to a folder of tables (``documents``, ``pages``,
``benchmark``, ``labels``).
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; shipping them by value
# means workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
