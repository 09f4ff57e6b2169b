"""Run with ``python -m pedalcast`` or pass this file to ``spark-submit``."""

import sys

from pedalcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
