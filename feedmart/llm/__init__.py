"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

- A corpus is a DataFrame with ``doc_id`` and ``text``. Null text is treated as empty, and invalid
  UTF-8 bytes are treated as U+FFFD. Texts are never truncated.
- Every row is a document. Duplicate rows all count, and null or duplicate ids pass through unchanged.
- A column that an operator adds replaces an input column of the same name.
- An empty input returns an empty result with the usual schema.
- Operators set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB unless the session already sets it.
- Intermediate results are written under ``spark.checkpoint.dir``, so that losing an executor only
  requires retrying its running tasks.
"""
