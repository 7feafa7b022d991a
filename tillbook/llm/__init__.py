"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Any other columns,
regardless of name, are ignored by metric operators and passed through unchanged by filters.
"""
