"""CLI entry point for ``python -m postlens`` and ``spark-submit``."""

import sys

from postlens.cli import main

sys.exit(main())
