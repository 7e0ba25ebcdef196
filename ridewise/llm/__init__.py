"""Operators for preparing language-model training text.

Every module holds one operator: a general function on DataFrames, and beside
it the job that applies it to a folder of tables.  Nothing outside this
subpackage imports it.
"""
