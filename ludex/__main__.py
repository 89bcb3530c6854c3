"""``python -m ludex``: see ``ludex.cli``."""

import sys

from ludex.cli import main

sys.exit(main())
