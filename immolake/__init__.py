"""immolake: a PySpark engine that turns raw apartment-listing crawls into analysis-ready tables.

The package is organised the way the data flows:

* ``functions``  - column expressions (text parsing, city/district rules, date keys)
* ``sources``    - readers and writers (listing tables, CSV exports, CSV hand-off, JDBC)
* ``operators``  - DataFrame -> DataFrame steps (dedup, cleaning, keys, star schema,
                   validation, page extraction, listing analytics)
* ``plans``      - end-to-end jobs that write the warehouse and report checks
* ``streaming``  - Structured Streaming versions of the ingest and upsert jobs
* ``jobs``       - one function per named job, taking ``(spark, tables_dir)``
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the tasks that call them,
# so the cluster needs no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
