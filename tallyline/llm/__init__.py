"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Those that return the
input rows preserve all other columns; an output column overwrites any column of the same name. Each
operator documents how it handles nulls, ties and duplicate rows. Empty input produces empty output.
"""
