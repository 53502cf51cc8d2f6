"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Other columns pass through. An output column overwrites any input column with the same name.
- Null text is treated as empty, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library imports this package.
"""
