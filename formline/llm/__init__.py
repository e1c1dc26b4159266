"""Operators that turn a table of documents into training data for language models.

Each operator reads only ``doc_id``, ``text`` and a few other documented columns, so extra input columns
never collide with its internal ones. The rest of formline does not depend on this package.
"""
