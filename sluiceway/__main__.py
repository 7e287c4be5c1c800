"""Entry point for `python -m sluiceway` and `spark-submit`."""

import sys

from sluiceway.cli import main

sys.exit(main())
