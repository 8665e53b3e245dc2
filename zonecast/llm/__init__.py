"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
with parameters of its own.  ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
