"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the standard tables.  Nothing outside this
subpackage imports it.
"""
