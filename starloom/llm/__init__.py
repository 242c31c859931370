"""Text preprocessing for LLM training: filtering, deduplication, archiving, search, scoring and sequence packing.

Operators take DataFrames with conventional column names: ``documents`` have an integer ``doc_id`` and ``text``;
``pages`` have an integer ``page_id``, ``url`` and ``html``. Nothing else in the library depends on this package.
"""
