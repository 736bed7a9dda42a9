"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface; ``queries.py`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
