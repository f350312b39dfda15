"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface (columns or
DataFrames in, columns or DataFrames out); ``jobs`` applies them to the
stored tables.  Nothing else in the library imports this subpackage.
"""
