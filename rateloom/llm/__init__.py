"""Operators for preparing language-model training data on Spark.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
