"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all follow these rules:

- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes are replaced
  with U+FFFD. A task needs memory for a few megabytes of text, or for its longest text.
- Other columns are passed through, including nulls. An input column with the same name as an
  output column is overwritten, as with ``withColumn``.
- Every row gets its own result, even if it is a duplicate or its ``doc_id`` is null.
- Empty input produces empty output.

Intermediate tables are Parquet files under ``spark.checkpoint.dir``, so they survive executor loss.
"""
