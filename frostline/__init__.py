"""frostline: DataFrame jobs for cold-storage warehouse data on Apache Spark.

The package turns warehouse feeds (landing XML files, flash-report CSVs,
CRM change events and the consolidated inventory facts) into typed tables and
daily customer KPIs.  Every job is a function from DataFrames to a DataFrame,
so Catalyst plans each one end to end; reading and writing stay at the edges.

Subpackages:

* ``sources``   - readers for the warehouse tables and for raw landing files.
* ``functions`` - column expressions shared by many jobs (dates, codes, JSON).
* ``operators`` - reusable relational building blocks: checked broadcasts,
                  wildcard configuration joins, table mutations, versioned tables.
* ``plans``     - the batch jobs: KPIs, location master, document checks,
                  event parsing, flash and landing-file pipelines.
* ``streaming`` - Structured Streaming jobs for files and change events.
"""

__all__ = ["session"]
