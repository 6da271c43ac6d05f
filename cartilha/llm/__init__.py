"""Text corpus preprocessing for language model training.

The operators take documents with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string, and a null `doc_id` as an ordinary value.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result.
- Filters preserve the input columns. All other operators ignore extra columns, which prevents
  name collisions with their own.
"""
