"""CLI entry point for ``python -m tidelex`` and ``spark-submit``."""

import sys

from tidelex.cli import main

if __name__ == "__main__":
    sys.exit(main())
