"""Prepares text corpora for training language models. Nothing else in quotemill depends on it.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Reports have one row per input row, so duplicate rows and null ids are preserved.
  They ignore all other columns, regardless of name.
- Operators that return documents preserve all input columns, overwriting one only if an added column has its name.
- When selecting one of several documents, the lowest id is kept. Null ids sort last, and a hash of the text
  breaks ties between equal ids.
"""
