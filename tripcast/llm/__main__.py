"""Command-line entry point for the corpus jobs: ``python -m tripcast.llm``."""

from tripcast.cli import main
from tripcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
