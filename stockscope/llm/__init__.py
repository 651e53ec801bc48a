"""Preparation of language-model training data: cleaning, de-duplication, mixing, packing and archives.

Each module holds one operator over DataFrames.  ``jobs`` applies them to whole
tables of a data folder and derives compact, comparable result columns.
Nothing else in the library imports this package.
"""
