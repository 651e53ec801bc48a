"""stockscope: equity-research advice data jobs on Apache Spark.

The package answers whole tables of "should this customer buy this stock?"
requests in one Spark plan, lands the raw inputs those answers need (price
files, customer profiles, market-data payloads, chat logs, agent events and a
research corpus) as typed tables, and processes conversation logs as tables.

Layout:

* ``sources``    -- reading and landing raw inputs (price files, payloads, profiles)
* ``functions``  -- reusable column expressions (cell parsing, JSON helpers)
* ``operators``  -- DataFrame-to-DataFrame jobs (history, analytics, requests,
  messages, retrieval, graph)
* ``plans``      -- whole jobs taking ``(spark, root)``: they read the tables
  under ``root``, run the operators and write their outputs
* ``streaming``  -- Structured Streaming versions of the live jobs

Nothing here is financial advice.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
