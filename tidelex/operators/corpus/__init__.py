"""Analytics over a labelled corpus.

Operators take the DataFrames from :mod:`tidelex.sources.corpus`, including any duplicates:
``assignments`` (``doc_id, category``), ``entries`` (``doc_id, term_id, weight``) or whole
``vectors`` (``doc_id, term_ids``), and a ``dictionary`` (``term_id, stem``).
"""
