"""Batch jobs: each reads inputs, applies operators and writes or updates its outputs."""
