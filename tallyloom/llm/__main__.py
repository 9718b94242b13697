"""``python -m tallyloom.llm``: list the corpus queries, or run one."""

from tallyloom.cli import main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(topics=[queries])
