"""settleflow: Spark jobs for a broker's order ledger and clearing-house data.

The package loads dBASE (DBF) statement files, keeps primary-keyed order
tables bucketed for shuffle-free joins, shards SQL over keyed tables, and
exports and reloads GBK delimited text.  Every job is a DataFrame pipeline:
functions take DataFrames (or paths) and return DataFrames.
"""

__version__ = "0.1.0"
