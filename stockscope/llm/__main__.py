"""CLI entry point for corpus jobs: ``python -m stockscope.llm near_duplicates /data/corpus``."""

from stockscope.__main__ import main
from stockscope.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
