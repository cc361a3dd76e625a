"""Operators that prepare text for training language models: scoring,
deduplication, decontamination, tokenising and training-order output."""
