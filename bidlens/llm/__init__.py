"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have a ``text`` and an integer ``doc_id``; pages have ``html``, a ``url`` and a ``page_id``.
- Null text is treated as empty. IDs may be null or duplicated, and null IDs sort last.
- Other columns pass through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
- All randomness is derived from hashes of the data, so task retries produce the same rows.
"""
