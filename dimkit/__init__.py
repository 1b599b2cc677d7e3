"""dimkit: dimensional modelling on Spark.

Operators (``dimkit.operators``) take and return DataFrames; the investor
warehouse jobs (``dimkit.plans``, ``dimkit.streaming``) bind them to a folder
of raw Parquet sources.
"""
