"""``python -m curul.llm JOB TABLES`` runs one of the jobs on a folder of corpus tables."""

import sys

from curul.cli import main
from curul.llm.jobs import JOBS

sys.exit(main(functions=JOBS))
