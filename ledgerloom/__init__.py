"""ledgerloom: a Spark-native loader for a retail-bank star schema.

The package turns the bank's operational tables (customers, accounts, loans,
deposits, payments and their code lists) into a warehouse of type-2 history
dimensions, a calendar, and daily payment, loan and balance facts, with a run
log.  Around that load it offers the reporting, reconciliation, data-quality
and streaming jobs a warehouse team runs on the same tables.

Layout:

* ``sources``   -- source schemas, scans, the warehouse store and its run log
* ``functions`` -- column expressions (date keys, title case, code checks)
* ``operators`` -- reusable DataFrame operators (SCD2 merge, latest row per
  key, size-checked lookups, connected components)
* ``plans``     -- the dimensions, facts, load pipelines and report queries
* ``streaming`` -- Structured Streaming versions of the payment fact, daily
  totals and the customer history
"""

OPEN_END = "9999-12-31"
