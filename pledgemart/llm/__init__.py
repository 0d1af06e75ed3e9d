"""Operators that prepare text, chats and embeddings for training language models.

Documents are rows with an integer `doc_id` and a `text`; vectors have an integer `vec_id` and an
`embedding`. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Text is never truncated, and an empty input table produces an empty result.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Operators that compare rows use the ID as the key. They drop rows with a null ID and deduplicate
  by ID, keeping the row with the maximum text or vector. Row-wise operators return every row,
  including duplicates.
"""
