"""Production-and-uptime warehouse for oil and gas assets, built on Spark.

Raw hourly readings and downtime incidents are validated, rejected rows are
logged with their reason, clean rows land in a star schema stored as Parquet,
and daily volumes, downtime and uptime per asset feed reporting views and
dashboard measures.  Every step is a DataFrame transformation so the work is
spread over the cluster; only small scalars (counts, last ids, lists of
touched days) ever come back to the Python process.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors whole, so that a cluster needs no copy of it.
register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
