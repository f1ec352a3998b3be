"""Entry point for ``python -m metricroll`` and ``spark-submit``."""

import sys

from metricroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
