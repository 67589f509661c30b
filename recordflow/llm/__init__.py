"""Operators that turn a raw text corpus into training data for language models.

Documents are passed as a DataFrame with an integer `doc_id` column and a `text` column. Nothing
else in the library depends on this package.
"""
