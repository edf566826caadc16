"""Predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

The data directory holds the store's tables and the vendor extracts, each as `<name>.parquet`. Plans
never modify it: those that load or rewrite data use a branch of the store in scratch space.

Each module has a companion `_sql` module with equivalent queries in plain DuckDB SQL. These are the
readable reference implementations, and the tests validate the Spark jobs against them.
"""
