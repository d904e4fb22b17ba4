"""Corpus operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
