"""Text preprocessing for language-model training: filtering, deduplication, scoring, mixing and tokenization.

Every operator takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, each input row produces one output row even if it
has a null id or is a duplicate, empty input produces empty output, and extra columns are ignored regardless of their
names.
"""
