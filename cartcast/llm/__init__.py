"""Text preprocessing for LLM training: filtering, deduplication, search and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All of
them treat null text as empty, pass null or duplicate ``doc_id`` values through like any other,
ignore other columns, and return an empty result for empty input. Text is never truncated: a task
holds at least one whole document, and may need up to about 50 times its size in working memory.
"""
