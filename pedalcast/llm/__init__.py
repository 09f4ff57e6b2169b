"""Text corpus preparation for language model training: filtering, deduplication and packing.

All operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases the same way:

- Rows with a null id are dropped. Rows are deduplicated by id, keeping the text that sorts last.
- Null text is treated as empty, and long texts are never truncated.
- Extra columns never affect the result, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
- Ties between documents are broken by the smallest id.
"""
