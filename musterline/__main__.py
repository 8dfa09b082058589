"""Entry point for ``python -m musterline`` and ``spark-submit``."""

import sys

from musterline.cli import main

if __name__ == "__main__":
    sys.exit(main())
