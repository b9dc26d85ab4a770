"""Preparation of training text for language models: cleaning, de-duplication, scoring, search and tokenization."""
