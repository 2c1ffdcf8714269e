"""Operators for preparing language-model training data from large document tables.

Nothing else in the package imports this subpackage. Every operator takes and
returns DataFrames; ``queries`` applies them to the tables of a data folder.
"""
