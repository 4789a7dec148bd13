"""Run a corpus job from the command line: ``python -m fitloom.llm JOB INPUT_DIR OUTPUT_DIR [--set NAME=VALUE]``."""

from fitloom.__main__ import main
from fitloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
