"""ledgerline: event cleaning, routing and monitoring as Spark DataFrame jobs.

The library turns an append-only message log into a ledger with one outcome
per message (duplicate, filtered, failed or processed), keeps a dead-letter
queue that can be listed and replayed, and derives counters, latency
histograms, 15-second series and threshold alerts from those tables.

Sub-packages:

* ``sources``   -- table loaders with declared schemas, the log parser.
* ``functions`` -- column expressions (JSON text, fingerprints, snake case,
  time grids, block-wise running totals and ranks).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole queries and batch jobs over a folder of tables.
* ``streaming`` -- the same rules applied to the log read as a stream.
"""

__version__ = "0.1.0"
