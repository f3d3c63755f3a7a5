"""Run a corpus query from the command line."""

from tallyloom.cli import discover_jobs, main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
