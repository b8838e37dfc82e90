"""Text preprocessing for language model training: extract, score, deduplicate, mix and pack.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only their
documented columns, so extra columns with any name are allowed. An empty corpus produces an empty
result with the usual schema. Nothing else in the library depends on this package.
"""
