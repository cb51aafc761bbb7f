"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, each treats null text as empty, never truncates text, returns empty output for
empty input, and overwrites or drops input columns whose names collide with its own.
"""
