"""CLI entry point for ``python -m curul`` and ``spark-submit``."""

import sys

from curul.cli import main

sys.exit(main())
