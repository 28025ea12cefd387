"""Preparation of text corpora for language-model training.

Every module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``); ``hexagone.llm.jobs`` applies each to the tables of a folder.
"""
