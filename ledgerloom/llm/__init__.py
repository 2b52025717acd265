"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame and read only `doc_id` and `text`, so
additional columns may have any name. Nothing else in the library imports this package.
"""
