"""Text corpus preparation for language model training: scoring, filtering, deduplication and mixing.

All operators follow these conventions; see their docstrings for operator-specific behaviour:

- Null text is treated as an empty string, and texts are always processed in full.
- Per-document results have one row per input row, even when ``doc_id`` is null or duplicated.
- Operators read only the columns they document. Those that return documents pass all other columns through,
  regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
