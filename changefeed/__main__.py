"""``python -m changefeed run <job> --tables DIR --out DIR``."""

import sys

from changefeed.jobs import main

sys.exit(main())
