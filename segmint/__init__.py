"""segmint: customer segmentation and market-basket analytics on Spark.

The library cleans and enriches a retail customer extract, prepares the
basket feed, clusters customers (k-means, DBSCAN, Ward), scores the
clusterings (silhouette, inertia), profiles the segments and mines
association rules inside each segment.  Every operator is a plain
``DataFrame -> DataFrame`` function built on Spark SQL, so the optimizer
sees one lazy plan from the parquet scan to the result.

Subpackages:

* ``sources``   - table schemas, readers and CSV input/output
* ``functions`` - column expressions (list literals, dates, statistics)
* ``operators`` - the relational and analytical operators
* ``plans``     - end-to-end jobs over a data folder
* ``streaming`` - incremental ingest of the basket feed and extracts
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
