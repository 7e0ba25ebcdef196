"""Ready-to-run jobs over a trip data folder.

Each job takes a session and the folder holding the trip tables and returns a
DataFrame; parameters default to the values the report uses.  Where the
result can be stated in SQL, the SQL stands beside the job as a constant
named after what it computes; it is written for DuckDB over the same tables
and serves as an independent check.
"""
