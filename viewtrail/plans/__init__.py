"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify the data directory. Those that run a job write to a new scratch directory under
`spark.checkpoint.dir`. Queries expressible in SQL have a reference definition in `sql/<query>.sql`.
"""
