"""Corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Throughout this package:

- Texts are processed without truncation. Null text is treated as empty unless an operator documents otherwise.
- IDs may be null or duplicated. Every row is a document, and empty input produces empty output.
- Extra columns never affect results. A column added by an operator overwrites any existing column of the same name.
"""
