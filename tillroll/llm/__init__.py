"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

A documents table has an integer ``doc_id`` and a ``text`` column; a pages table has an integer
``page_id``, a ``url`` and an ``html`` column. Every operator documents how it handles nulls, duplicate
rows and extra columns, and returns an empty result for empty input.
"""
