"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with `doc_id` and `text` and read only the columns they specify, so
extra columns can have any name. Nothing else in millrace depends on this package.
"""
