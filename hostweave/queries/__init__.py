"""Predefined analytical queries over a directory of Parquet tables.

Each query takes ``(spark, tables)``, where ``tables`` is the directory path, and returns a DataFrame.
Each ``*_sql`` module reimplements the corresponding module's queries in DuckDB SQL for independent validation.
"""
