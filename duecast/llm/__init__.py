"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and packing.

Every document operator takes a DataFrame with an integer ``doc_id`` column and a string ``text`` column.
Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with a null id;
- empty input returns an empty result with the same output schema;
- other columns are never read, so their names cannot collide; the ``drop_*`` filters pass them through.
"""
