"""Entry point for ``python -m topicloom`` and for ``spark-submit``."""

import sys

from topicloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
