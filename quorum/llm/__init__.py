"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, personal data, archives, token counts, packing and sharding.

Every operator takes and returns DataFrames.  Columns that an operator does not
name pass through or are ignored; nulls count as empty texts.
"""
