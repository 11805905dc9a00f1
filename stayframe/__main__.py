"""CLI entry point: `python -m stayframe --help`."""

import sys

from stayframe.cli import main

sys.exit(main())
