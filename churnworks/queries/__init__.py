"""Predefined analytical queries over a folder of the retailer's tables.

Every query is a function ``(spark, folder) -> DataFrame``. Any artifacts it produces (models, reports,
output tables) are written to a new folder under ``spark.checkpoint.dir``. The matching ``*_sql`` module
provides a DuckDB SQL reference implementation that the tests compare the query results against.
"""
