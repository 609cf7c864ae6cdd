"""Preparation of language-model training data: filtering, deduplication,
scoring, tokenisation, packing and formatting of a text corpus, as Spark jobs."""
