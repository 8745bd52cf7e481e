"""tracklab: batch analytics for music-catalogue exports on Spark.

Every public operator is a pure ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst can prune columns, push filters to the
Parquet scan and plan partial (map-side) aggregation.  Jobs in
``tracklab.plans`` chain operators and write results; ``tracklab.streaming``
holds the incremental, checkpointed variants.
"""

__version__ = "0.2.0"
