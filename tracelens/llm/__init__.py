"""Preparing training data for language models: scoring, deduplication, formatting, tokenizing, archiving and packing.

Every operator takes and returns DataFrames; ``jobs`` applies them to stored tables.
"""
