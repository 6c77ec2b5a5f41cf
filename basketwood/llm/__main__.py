"""Entry point for running the corpus jobs with ``python -m basketwood.llm`` or ``spark-submit``."""

from basketwood.cli import main
from basketwood.llm.jobs import JOBS

main(jobs=JOBS)
