"""Jobs over a data set folder: each function takes (spark, data_dir) and returns a DataFrame.

The SQL constants beside the jobs state the same results in plain SQL over
the tables (registered as views under their own names); the test suite
runs them on DuckDB and compares.
"""
