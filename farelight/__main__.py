"""Run the command line: ``python -m farelight``."""

import sys

from farelight.cli import main

sys.exit(main())
