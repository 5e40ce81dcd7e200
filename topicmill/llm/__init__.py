"""Corpus preparation for language model training: filtering, deduplication and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library
imports this subpackage, which additionally requires ``regex``, ``tokenizers`` and ``zstandard``.
"""
