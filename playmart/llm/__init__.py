"""Operators that turn raw text collections into training data.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
