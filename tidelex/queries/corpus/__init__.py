"""Queries over the labelled corpus, with their SQL definitions in ``sql/``."""
