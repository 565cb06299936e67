"""Preparation of text, chat and vector data for training language models.

Each module holds one job: an operator on DataFrames, and a function of
(spark, folder) that applies it to the landed Parquet tables.
"""
