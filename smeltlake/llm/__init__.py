"""Prepare text corpora for training language models: filter, deduplicate, score, tokenize and pack."""
