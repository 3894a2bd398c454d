"""Structured Streaming jobs.

Each job has a ``start_*`` function and a function that reads its output. ``start_*`` takes a stream
and a root directory for checkpoints and outputs, and returns the running queries. When restarted
with the same root, a job resumes from its checkpoint without losing or duplicating rows. By default
it processes all available files and stops. Pass a trigger ``interval`` such as ``"1 minute"`` to
keep polling for new files.
"""
