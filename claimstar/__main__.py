"""CLI entry point for ``python -m claimstar`` and ``spark-submit``."""

import sys

from claimstar.cli import main

sys.exit(main())
