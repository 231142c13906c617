"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
:mod:`giftgrid.llm.jobs` applies them to stored tables.
"""
