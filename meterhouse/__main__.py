"""CLI entry point for ``python -m meterhouse`` and ``spark-submit``."""

import sys

from meterhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
