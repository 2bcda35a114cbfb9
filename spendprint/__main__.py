"""Entry point for ``python -m spendprint`` and ``spark-submit``."""

from spendprint.cli import main

main()
