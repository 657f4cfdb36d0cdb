"""trackfold: experiment tracking, model registry and serving analytics on Spark.

The library turns raw exports of a tracking store (runs, params, tags, metric
points), a model registry (versions, stage changes) and a serving layer
(inference log, delayed outcomes, training examples) into clean tables and
reports.  Every job is a plain DataFrame plan: Catalyst prunes columns, pushes
filters into the Parquet scan and chooses the physical joins and aggregates.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (pandas UDFs, grouped
# replays) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
