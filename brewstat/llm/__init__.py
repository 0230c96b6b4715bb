"""Preparing text corpora for language-model training: ten operators and their queries."""
