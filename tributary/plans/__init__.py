"""Ready-made jobs over the record logs: word counts, balances, user tables,
favourite colours, purchase enrichment, lookups and landing checks.

Each module has DataFrame-in, DataFrame-out functions and ``*_job``
functions that read the named tables from a folder. SQL constants beside
them state the same results for an independent engine over the same tables.
"""
