"""Entry point for ``python -m shelfmark.llm JOB ...``."""

from shelfmark.cli import main
from shelfmark.llm.jobs import COMMANDS

raise SystemExit(main(jobs=COMMANDS))
