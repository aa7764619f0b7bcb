"""CLI entry point for ``python -m tremorlake`` and ``spark-submit``."""

import sys

from tremorlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
