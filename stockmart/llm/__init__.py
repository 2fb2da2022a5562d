"""Preparation of text corpora for language models.

Each module holds one operator over a DataFrame of documents and a
``run_<name>(spark, folder)`` job that reads its tables from
``<folder>/<table>.parquet``. Nothing else in the library imports this package.
"""
