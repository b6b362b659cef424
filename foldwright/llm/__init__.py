"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless its
docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null ``doc_id`` are dropped;
- rows with a duplicate ``doc_id`` are reported individually, and filters keep one of them;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
