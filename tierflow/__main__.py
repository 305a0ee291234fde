"""Entry point for ``python -m tierflow`` and for ``spark-submit``."""

import sys

from tierflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
