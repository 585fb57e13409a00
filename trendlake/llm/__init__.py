"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and output.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column, or with ``page_id``, ``url`` and ``html``.
They read only the columns they require, so extra columns can have any name. ``jobs`` applies the operators to a
directory of tables. Nothing else in the library depends on this subpackage.
"""
