"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each query module has a companion ``_sql`` module with reference implementations in plain DuckDB
SQL, which are not designed to scale. The tests compare the results of the two.
"""
