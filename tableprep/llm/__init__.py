"""Operators for preparing language-model training data from stored tables.

Each module holds one operator with a general interface over DataFrames;
``jobs.py`` applies them to the stored tables.
"""
