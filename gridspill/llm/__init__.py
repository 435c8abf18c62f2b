"""Corpus preparation for language-model training, on Spark.

Each module holds one operator on tables of documents (``doc_id``, ``text``,
``lang``, ``source``); ``jobs`` applies them to the tables of a source folder.
"""
