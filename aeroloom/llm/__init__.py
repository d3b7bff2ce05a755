"""Operators for preparing text corpora: classifiers, near-duplicate search,
source mixing, tokenising, licence scans, vector search and URL filters.

Every operator takes and returns DataFrames. What needs Python runs in Arrow
batches inside Spark's tasks; models are fitted on a bounded sample of labelled
rows, and everything else covers all rows.
"""
