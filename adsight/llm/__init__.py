"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a documents table (a key column and a text column). The functions
of ``adsight.llm.jobs`` run them over a folder of tables. Nothing outside this package imports it.
"""
