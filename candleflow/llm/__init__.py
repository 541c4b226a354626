"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. The following rules apply to all
operators; operator-specific behaviour is described in each docstring.

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- Operators that report on documents return one row per input row, including duplicate rows and
  null ids. They read only their documented columns, so extra columns cannot cause name collisions.
- Operators that filter or repeat documents pass all input columns through unchanged.

No other part of the library imports this package.
"""
