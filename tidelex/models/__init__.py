"""Models trained on the corpus and on vessel tracks.

Each predictive model is a class with ``fit``, ``save`` and ``load``, and a method that scores new
data. ``save`` fails if the output directory already exists.
"""
