"""Preparation of text corpora for language-model training: filtering, deduplication,
search, tokenization, packing, chat formatting and scoring, each as a Spark job."""
