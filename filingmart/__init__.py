"""filingmart: Spark jobs over quarterly financial-statement data sets.

The package loads the quarterly data-set archives (submissions, numbers,
presentation lines and tag definitions), stages them into typed,
quarter-partitioned tables, builds the balance-sheet, income-statement and
cash-flow fact tables and the marts derived from them, checks their quality
and offers the analyst's query surface (company search, previews, statistics,
ad-hoc SQL, CSV and JSON exports).

Every operator is a function from DataFrames to DataFrames; reading and
writing stay at the edges (``filingmart.sources``).  Functions whose name ends
in ``_job`` take ``(spark, data_root)`` and run a whole job over the tables
stored under ``data_root``.
"""

__version__ = "0.1.0"
