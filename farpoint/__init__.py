"""farpoint: distance-based outlier detection and k-center clustering of
two-dimensional points on Apache Spark.

Every operator is a DataFrame-in, DataFrame-out function built from Spark
SQL expressions, joins, aggregations and windows, so Catalyst plans it
and the work spreads over the cluster.  See ``README.md`` for the map of
modules.
"""

__version__ = "0.1.0"
