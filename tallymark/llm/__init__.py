"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- A *word* is a sequence of characters other than ASCII whitespace. Null text is treated as empty.
- Texts are never truncated, regardless of length.
- Every input row gets its own result, so duplicate rows produce duplicate results. Ids may be null
  or duplicated. Empty input produces an empty result with the usual schema.
- An operator that adds columns replaces input columns of the same name and keeps all others.
"""
