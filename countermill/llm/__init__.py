"""Operators that prepare a text corpus for training language models.

All operators read ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as empty, and text is always processed in full.
- Documents are identified by the composite key (``doc_id``, ``text``). Null ids are valid, rows
  with the same id but different text are distinct, and duplicate rows produce duplicate results.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces an empty result with the usual schema.
"""
