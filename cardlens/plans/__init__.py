"""Whole jobs over a folder of tables. Each public job is a function ``(spark, tables_dir) -> DataFrame``."""
