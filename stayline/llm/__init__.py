"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and packing.

The document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is
treated as empty, text is never truncated on read, and no other column is read, regardless of its name.
"""
