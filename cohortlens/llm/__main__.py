"""Command-line entry point for the corpus queries: ``python -m cohortlens.llm``."""

from cohortlens.cli import build_parser, main
from cohortlens.llm import queries

if __name__ == "__main__":
    main(parser=build_parser([queries], []))
