"""Ledger lineage and capital analytics on Spark.

The package answers the questions a regulatory-capital team asks of its
warehouse, for every row of a table at once:

* ``sources``   - declared schemas and readers for the warehouse tables and
  for a table of stored-routine source files.
* ``functions`` - column helpers for the warehouse dialect (blank-padded
  flags, guarded division, day counts, month-end arithmetic).
* ``operators`` - DataFrame-in, DataFrame-out building blocks: table
  maintenance, relational shapes, search, staging pipelines, capital and
  risk formulas, value tracing and lineage extraction.
* ``plans``     - the named jobs, each a function of ``(spark, base_dir)``
  that reads the warehouse tables under ``base_dir`` and binds operators.
* ``streaming`` - Structured Streaming loaders with restartable checkpoints.
"""

__version__ = "0.1.0"
