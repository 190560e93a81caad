"""Operators that turn crawled text into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string. Operators that rewrite text preserve nulls.
- A null ``doc_id`` is a valid value and sorts last.
- Rows with the same ``doc_id`` and ``text`` count as one document, and each row gets its result.
- Texts are never truncated, regardless of length.
- Other columns pass through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
