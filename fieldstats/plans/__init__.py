"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword options and composes the
operators, so it can be run from the command line, a scheduler or a test.
"""
