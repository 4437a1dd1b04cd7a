"""Text corpus preprocessing for language models: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame and return it with result columns added, overwriting any input columns of the same name.
Documents have an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this package.
"""
