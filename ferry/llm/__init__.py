"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (columns or frames in,
columns or frames out); ``queries`` applies them to whole tables.
"""
