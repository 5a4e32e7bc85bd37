"""netledger: a network asset inventory built on Spark DataFrames.

It turns scan-run manifests, scanner XML output and records from other discovery
feeds into a de-duplicated, auditable asset inventory: observations are
normalized and validated, bad records are quarantined, hosts are resolved to
stable asset ids within each tenant and zone, their names, addresses, services,
labels and OS guesses are merged, history is kept for as-of queries and change
tracking, and reports cover inventory, exposure, scan coverage and errors.

Layout:
  sources/    reading the raw tables with declared schemas; the table store
  functions/  Column expressions shared by the operators (text, hashing, IPv4)
  operators/  DataFrame-in, DataFrame-out operators, one module per concern
  plans/      end-to-end jobs that wire operators over a folder of tables
  streaming/  the incremental, restartable inventory update
"""

__version__ = "0.1.0"
