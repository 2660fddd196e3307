"""Entry point for ``python -m tallyway`` and for ``spark-submit``."""

import sys

from tallyway.cli import main

sys.exit(main())
