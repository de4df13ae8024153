"""ledgerloom: store-payment reconciliation and companion batch jobs on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions`` - column expressions (field splitting, money, dates, integers);
* ``sources``   - line tables and text files in, reports and tables out;
* ``operators`` - the table operators (feed parsing, reconciliation, log roll-up,
  word count, link ranking, keyed tables);
* ``plans``     - whole jobs that read a folder of input tables and compose operators;
* ``streaming`` - Structured Streaming forms of the ingestion and roll-up jobs.

Nothing here creates a session, collects rows or uses RDDs or Python UDFs; every
operator is a declarative plan that Catalyst optimizes and Tungsten executes.
"""

__version__ = "0.1.0"
