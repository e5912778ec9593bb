"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents (``doc_id``, ``text``), pages (``page_id``, ``url``,
``html``) or embeddings (``vec_id``, ``embedding``). :mod:`wardlens.llm.queries` applies each of
them to a directory of tables. The rest of the library does not depend on this package.
"""
