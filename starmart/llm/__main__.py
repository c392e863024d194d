"""CLI entry point for the corpus jobs: `python -m starmart.llm <job> <data folder> [options]`."""

from starmart.cli import main
from starmart.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
