"""Entry point for ``python -m flatkin`` and ``spark-submit``."""

import sys

from flatkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
