"""Preparation of text corpora for language models: scoring, filtering, removal of duplicates
and personal data, tokenizing, packing and storage, each as a Spark job over whole tables."""
