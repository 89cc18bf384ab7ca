"""Entry point for ``python -m tripsieve`` and for ``spark-submit``."""

import sys

from tripsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
