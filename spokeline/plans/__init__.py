"""Jobs: each reads the tables in a folder, composes the operators and returns a DataFrame.

Every job takes `(spark, tables_dir)` plus keyword parameters with documented defaults.
"""
