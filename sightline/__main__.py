"""``python -m sightline``: see ``sightline.cli``."""

import sys

from sightline.cli import main

sys.exit(main())
