"""Prepare crawled pages and documents as training data for language models.

The operators are DataFrame transformations; `jobs` applies them to a directory of tables. Documents
have `doc_id` and `text` columns, both of which may contain duplicates and nulls.
"""
