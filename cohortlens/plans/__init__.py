"""The cohort-profile analyses, each a function from input DataFrames to a result DataFrame.

Every module also holds, as ``*_SQL`` constants, an independent SQL
statement of what each result contains. They are written for DuckDB over
the raw input tables (registered as views under their own names) and are
used by the tests to check the Spark plans.
"""
