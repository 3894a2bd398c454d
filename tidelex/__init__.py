"""PySpark analytics for vessel position logs and labelled news corpora."""
