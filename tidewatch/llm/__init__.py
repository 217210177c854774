"""Operators that turn raw text, pages and vectors into training data.

Every operator takes a DataFrame, selects the columns that it needs by name (so
other columns never clash), and returns a DataFrame.  The ``*_query`` functions
run an operator over a folder of tables.
"""
