"""Text preprocessing for LLM training: filtering, deduplication, scanning, tokenisation and embeddings.

The text operators take *documents*: a DataFrame with a ``doc_id`` BIGINT and a ``text`` STRING. Other
columns are never read, regardless of name. Each task holds a few megabytes in memory at a time, or
one whole document if that is larger.
"""
