"""Command-line entry point for ``python -m aneroid``."""

import sys

from aneroid.cli import main

sys.exit(main())
