"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. Task memory scales with the longest text, not the corpus size.
- A document is identified by its ``doc_id`` and text. A null id is a valid id. Rows that match on
  both are duplicates of one document, and each gets the same result.
- Other columns are ignored. Operators that add columns pass the others through, overwriting any
  with the same name as an added column.
- Empty input produces an empty result.
"""
