"""Operators for building language-model training sets from text tables.

Each module holds one operator with a general interface over DataFrames;
`queries` applies them to whole stored tables.
"""
