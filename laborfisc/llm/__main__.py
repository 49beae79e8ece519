"""Run a corpus job from the command line: `python -m laborfisc.llm JOB SOURCE_DIR`."""

import sys

from laborfisc.cli import main
from laborfisc.llm import jobs
from laborfisc.registry import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
