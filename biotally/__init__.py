"""Harvest, ingest and report on species occurrence records with Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations,
``sources`` and ``sinks`` handle I/O, ``streaming`` updates tables incrementally, and ``plans``
composes these into jobs over a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
