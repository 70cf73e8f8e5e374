"""Entry point for ``python -m tradevet`` and ``spark-submit``."""

import sys

from tradevet.cli import main

sys.exit(main())
