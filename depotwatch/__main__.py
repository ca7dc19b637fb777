"""Entry point for ``python -m`` and ``spark-submit``."""

import sys

from depotwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
