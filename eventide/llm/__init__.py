"""Preparation of text corpora for language-model training: cleaning,
deduplication, mixing, formatting and tokenisation as Spark jobs."""
