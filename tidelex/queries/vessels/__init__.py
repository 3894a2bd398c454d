"""Queries over the position log, with their SQL definitions in ``sql/``."""
