"""Operators that prepare text, pages and vectors for training language models.

Nothing outside this package imports it.  Each module holds one operator, plus
a few shared helpers: ``buffers`` (Arrow text as byte arrays), ``encoder``
(cached tokenizing), ``vectors`` (usable vectors), ``similar`` (exact Jaccard
within candidate groups) and ``columns`` (unused column names).
"""
