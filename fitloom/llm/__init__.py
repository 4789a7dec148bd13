"""Text preprocessing for language models: scoring, filtering, deduplication, mixing, chat examples and crawl archives.

Document operators read the ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
