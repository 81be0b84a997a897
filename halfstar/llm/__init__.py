"""Operators that prepare text corpora for training language models.

Each module holds one operator and a job ``(spark, data_dir) -> DataFrame``
that applies it to a whole table: language identification, near and exact
duplicates, token attribution, web archives, source mixing, piece encoding,
chat formatting, text fingerprints and toxicity.
"""
