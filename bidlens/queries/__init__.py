"""Built-in queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

Queries use the library's default rules and write any output to a new scratch directory. To choose
the destination, call the jobs in ``bidlens.plans`` and ``bidlens.streaming``.
"""
