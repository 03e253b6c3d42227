"""Document ingestion and passage search on Spark.

Documents are parsed into labelled text items, split into overlapping chunks and embedded. Chunk
records are logged by day, merged into a vector index and searched, all as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
