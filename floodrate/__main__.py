"""Entry point for ``python -m floodrate`` and for ``spark-submit``."""

import sys

from floodrate.cli import main

if __name__ == "__main__":
    sys.exit(main())
