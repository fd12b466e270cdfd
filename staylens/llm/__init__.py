"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents; queries.py applies
them to the tables of a folder.
"""
