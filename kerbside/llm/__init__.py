"""Preparing text corpora for model training: filtering, de-duplication, mixing, tokens, shards.

Operators take and return DataFrames of documents (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``); ``queries`` applies them to a folder of tables with production settings.
"""
