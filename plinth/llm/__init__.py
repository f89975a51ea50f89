"""Preparation of text corpora for language-model training.

Every module holds one operator over Spark DataFrames, with its own
interface, and a thin query that applies it to a whole input table with
production parameters.  Operators read the columns they are given by name,
ignore all others, and state in their docstrings what they return for null,
empty and repeated rows.
"""
