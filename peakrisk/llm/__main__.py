"""The command line: ``python -m peakrisk.llm QUERY CORPUS [options]``."""

import sys

from peakrisk.cli import main
from peakrisk.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in QUERIES}))
