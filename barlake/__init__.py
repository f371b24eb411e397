"""barlake: a Spark-native lakehouse for daily price bars.

The package ingests vendor price bars incrementally, validates and
de-duplicates them into a clean daily table, derives rolling and monthly
features and technical indicators, cross-validates next-day close
regressors per symbol, forecasts the next trading sessions with an 80%
band, publishes the forecasts to serving tables and audits them.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``symbol``
so that one plan serves any number of symbols; nothing is collected to the
driver.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Grouped pandas functions defined in this package are serialised by value,
# so executors run them whether or not the package is installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
