"""Writers and readers for a family of flat tables.

A single Spark job writes all tables, each to its own folder. Sinks never overwrite data: they raise
an error if the output folder already exists.
"""
