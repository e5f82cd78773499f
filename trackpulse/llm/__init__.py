"""Operations that prepare text documents for training language models.

A ``documents`` table has one row per document with ``doc_id`` and ``text``.
Every operator takes such a DataFrame, reads whole texts, counts a null text
as an empty one, keeps repeated rows as rows of their own and ignores other
columns. Modules hold an operator and the job that applies it to a folder of
tables.
"""
