"""Entry point for ``python -m yearloom`` and ``spark-submit``."""

import sys

from yearloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
