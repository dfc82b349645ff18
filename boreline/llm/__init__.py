"""Prepare text corpora for language model training: cleaning, deduplication, mixing and tokenization.

Operators read only the columns they specify, so inputs may contain additional columns. Unless
documented otherwise, an operator returns one row per input row, treats null text as empty, and
returns an empty result for empty input.
"""
