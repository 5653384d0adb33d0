"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to a folder of landed tables.  Python runs only inside tasks, on
Arrow batches; Spark deals out, shuffles and joins the rows.
"""
