"""``python -m stationstats means|series [--lenient] <in> [<in>...] <out>``."""

import sys

from stationstats.plans.jobs import main

sys.exit(main())
