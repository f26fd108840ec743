"""Roll-call voting analytics on Spark.

The package turns parliamentary voting documents and member rosters into silver
and gold tables (party lines, cohesion, member loyalty, cross-club agreement),
and adds ingest, data-quality, similarity and streaming jobs around them.
Every job is a DataFrame-in, DataFrame-out function; the caller owns the
session and the paths.

The few functions that run inside Spark tasks (grouped pandas steps and the
landing writer) are shipped with the tasks by value, so executors need not have
this package installed.
"""

import sys


def _ship_functions_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()

__all__ = ["schemas"]
