"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string. Documents are processed whole, so a task needs memory for
  a small multiple of the longest one.
- Scorers work row by row and preserve every row. Cross-document operators drop rows with a null
  `doc_id`, since the output could not reference them.
- Empty input produces empty output with the usual schema.
- Other columns are never read. When they are passed through, output columns overwrite input columns
  of the same name.
- Results do not depend on row order or partitioning, so tasks are safe to retry.

Each operator documents how it handles ties and duplicate rows.
"""
