"""Preparation of text corpora for training language models: filtering, de-duplication, tokenizing, packing."""
