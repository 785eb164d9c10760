"""cinerank: rating analytics and recommendation as Spark DataFrame jobs.

The package is organised by the kind of work:

* ``sources``   - table schemas, catalogue and rating loaders, raw-line parsing and ingestion
* ``functions`` - column expressions shared by many jobs (clipping, UTC days, hashing, dot products)
* ``operators`` - relational analytics over ratings, catalogue and feed
* ``model``     - the biased matrix-factorisation model: training, scoring, ranking, storage
* ``streaming`` - Structured Streaming jobs over the rating feed
* ``plans``     - end-to-end jobs that read a folder of tables and return one result DataFrame

No module holds a global session and no Spark work runs at import time; importing the
package only asks PySpark to ship its Python kernels to executors by value.
"""

__version__ = "0.1.0"


def _ship_kernels_by_value() -> None:
    """Serialise this package's functions by value when Spark ships Python kernels
    (``mapInPandas`` / ``applyInPandas``) to executors, so workers need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_kernels_by_value()
