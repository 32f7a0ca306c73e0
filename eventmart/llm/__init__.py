"""Preparing text corpora for language-model training: filtering, deduplication, tokens, packing.

Every operator takes a table of documents (``doc_id``, ``text`` and any further
columns) and does its work on the executors. Texts are read whole; a NULL text
counts as empty unless an operator says otherwise.
"""
