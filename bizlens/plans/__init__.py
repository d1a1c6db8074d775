"""Dataset-bound jobs: each binds the raw tables under a folder to the operators.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
