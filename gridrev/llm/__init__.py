"""Text preparation for language-model training: tokens, duplicates, filters, packing.

Operators take a documents table with a ``doc_id`` and a ``text`` column and
ignore any other column, whatever its name.  A NULL text counts as empty.
"""
