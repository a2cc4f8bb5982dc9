"""Operators that turn a raw text corpus into training data for a language model.

Each takes and returns DataFrames. Unless documented otherwise, an operator preserves the input rows and columns
and adds its output columns. An input column with the same name as an output column is overwritten; no other names
are reserved. Nothing else in the library depends on this package.
"""
