"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface and the query that
applies it to a folder's tables.  Operators read the columns they need, so
extra columns of any name do no harm; a null text counts as an empty one.
"""
