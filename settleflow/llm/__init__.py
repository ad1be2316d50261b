"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``documents`` tables have the columns doc_id, text, lang, source and n_chars.
"""
