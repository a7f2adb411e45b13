"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator and documents its edge cases. Documents are rows with an integer `doc_id` and a
`text`; other columns, whatever their names, are ignored or passed through unchanged. Nothing else in Volute depends on
this package.
"""
