"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that
return a report ignore any columns they do not use. Those that return the input rows pass through
all other columns, regardless of name, and overwrite only their documented output columns.
"""
