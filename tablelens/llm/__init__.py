"""Text corpus preparation for language-model training: deduplication, filtering, scrubbing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``) and, unless
documented otherwise, return one row per input row with result columns added. Result columns overwrite
input columns of the same name, other columns pass through, and empty input gives an empty result.
Nothing else in the library depends on this package.
"""
