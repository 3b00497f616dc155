"""ledgerfeed: finance feeds from library till and purchasing ledgers, on Spark.

The package turns point-of-sale ledgers (charges, payments, refunds, till
closings) into a VAT-split income journal, and supplier invoices into an
invoice feed for an accounting system.  Every job is a DataFrame plan:

* ``sources``   typed scans of the ledger tables and the settings table
* ``functions`` column expressions (blank tests, money rounding, quoting)
* ``operators`` table-to-table steps (selections, joins, sessions, sums)
* ``plans``     the end-to-end runs: income journal, invoice feed, export
* ``streaming`` the same export and the ledger ingest driven by streams
* ``jobs``      one named job per report, each taking ``(spark, location)``
"""

__version__ = "0.1.0"
