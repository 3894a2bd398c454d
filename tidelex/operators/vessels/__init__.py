"""Analytics over vessel position logs.

Operators take ``reports`` as returned by :func:`tidelex.sources.positions.parse_reports`. Unless
documented otherwise, duplicate rows are counted, ids are compared as exact strings, and null is
treated as a regular grouping key.
"""
