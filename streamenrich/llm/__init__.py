"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and, below it, a job of
``(spark, tables_folder)`` that applies it to a whole table. ``documents`` has the columns
``doc_id, text, lang, source, n_chars``; a null text counts as an empty one everywhere.
"""
