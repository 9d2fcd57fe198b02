"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them with production parameters to the standard tables.
"""
