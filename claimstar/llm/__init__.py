"""Prepare a text corpus for training language models: filter, deduplicate, redact, tokenize, pack and shard it.

The operators take a DataFrame of documents with a ``text`` column and, where order or identity matters, an integer
``doc_id``. Operators that add columns overwrite input columns of the same name and preserve all others.
"""
