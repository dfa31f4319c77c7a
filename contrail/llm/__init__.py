"""Preparing training data for language models: cleaning, deduplicating, scoring and packing documents.

Each module holds one operation on a table of documents (``doc_id``, ``text``, ``lang``,
``source``) and a function ``run_…(spark, folder)`` that applies it to a folder of tables.
"""
