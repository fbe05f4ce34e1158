"""Preparation of training text: cleaning, deduplication, mixing, sharding and packing of corpora.

Each module holds one operation. The operation takes a DataFrame and returns one; the
functions that take ``(spark, sf_dir)`` apply it to a folder of tables.
"""
