"""ordertide: event-time analytics for restaurant order and payment streams on Spark.

The package turns landed order and payment records into bronze, silver and gold
tables, deduplicates them, aggregates them by event-time window under
cutoffs, enriches them with dimension tables, finds unpaid orders and audits
late and duplicated data.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and distributes
the work; streaming jobs live in :mod:`ordertide.streaming` and their batch
counterparts, which evaluate the same run-by-run cutoff rules over whole
tables, live in :mod:`ordertide.plans`.
"""

__version__ = "0.1.0"
