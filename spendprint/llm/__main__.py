"""CLI entry point for the corpus jobs: ``python -m spendprint.llm JOB INPUT OUTPUT``."""

from spendprint.cli import main
from spendprint.llm import jobs

main(modules=[jobs])
