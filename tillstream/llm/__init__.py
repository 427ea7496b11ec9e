"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Scoring
and classification operators preserve all input rows and columns and append their output columns.
An input column with the same name as an output column is overwritten; no other names are reserved.
"""
