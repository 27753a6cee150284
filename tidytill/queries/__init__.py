"""Ready-to-run jobs and reports over a data folder.

Every public function takes a SparkSession and a folder containing the input tables, and returns
a DataFrame. Those that write tables also take an ``output`` folder, which defaults to a scratch
folder that exists for the lifetime of the application.

A constant ending in ``_SQL`` is a query's reference implementation in plain DuckDB SQL, not
optimized for scale. The tests check each query against its reference SQL.
"""
