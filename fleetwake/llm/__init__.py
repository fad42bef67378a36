"""Operators that prepare a text corpus for training language models.

Documents are rows with a long ``doc_id`` and a string ``text``. The modules at this level are the operators, which
take and return DataFrames. ``common`` contains shared Spark utilities, and ``kernels`` contains the vectorized code
that runs inside Spark tasks. Nothing else in the library depends on this package.
"""
