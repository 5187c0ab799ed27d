"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames (documents, pages,
conversations or embeddings); ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors whole, so that a cluster needs no copy of it.
register_pickle_by_value(sys.modules[__name__])
