"""CLI entry point: ``python -m shelfcast --help``."""

import sys

from shelfcast.cli import main

sys.exit(main())
