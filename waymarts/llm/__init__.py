"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns; some operators also read ``lang`` and
``source``. The rest of the library does not depend on this package.
"""
