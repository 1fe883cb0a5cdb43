"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and further columns): duplicate removal at the level of documents, lines and
passages, near-duplicate joins, quality scoring, personal data, benchmark
decontamination, text extraction from web pages, source mixing and token
files.  ``queries`` applies each of them to the tables of a folder.

All operators treat a NULL text as an empty one, read every row and every
whole text, and accept empty tables, repeated rows and extra columns.
"""
