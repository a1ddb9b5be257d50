"""Text corpus preparation for language model training, and embedding search.

Text operators read the ``doc_id`` and ``text`` columns and are unaffected by other columns,
regardless of their names. Nothing else in the library depends on this package.
"""
