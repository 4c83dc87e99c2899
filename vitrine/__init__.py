"""Spark jobs that turn raw snapshots, series, registries, match feeds, pages and streams into reports.

The package registers itself with PySpark's cloudpickle so that the Python
functions it hands to Spark (grouped pandas functions, ``mapInPandas``,
stateful stream functions) travel to the executors by value: executors need
PySpark, pandas and the standard library, but not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
