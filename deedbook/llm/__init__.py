"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Each row is a separate document, even if rows are duplicated or `doc_id` is null or not unique.
- Operators that report on documents return `doc_id` plus their own output columns, while those
  that filter or transform documents preserve the input columns. Other input columns are never
  read, so their names cannot collide.
- Empty input produces empty output.
"""
