"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a decision. They are preserved on rows that pass through, except that
  an operator's output column replaces any input column with the same name.
- The input may be scanned more than once, so it must be deterministic.
"""
