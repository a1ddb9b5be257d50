"""CLI entry point for ``python -m viewmill`` and ``spark-submit``."""

import sys

from viewmill.cli import main

sys.exit(main())
