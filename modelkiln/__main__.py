"""Run a job with ``python -m modelkiln``, or by passing this file to ``spark-submit``."""

from modelkiln.cli import main

main()
