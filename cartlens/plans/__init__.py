"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every public function here takes ``(spark, data_dir)`` plus keyword
parameters, wires the operators together lazily and leaves physical
planning to Spark.  DuckDB SQL constants beside some jobs state the same
result independently and are used by the test suite.
"""
