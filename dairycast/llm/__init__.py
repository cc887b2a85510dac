"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operation on a table of documents, pages or embeddings;
``queries`` applies them to a folder of tables.
"""
