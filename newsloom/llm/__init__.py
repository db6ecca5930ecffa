"""Text corpus preparation for training language models.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns, or of pages with an ``html`` column.
All operators follow these conventions and document any further behaviour themselves:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. If an operator passes them through, any that share a name with an
  output column are overwritten.
- A document is identified by its id and text. Rows that match on both are duplicates of one document and
  get the same result. Null ids are preserved, and sort last where order matters.
"""
