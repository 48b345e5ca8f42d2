"""Run a corpus job: ``python -m loanloom.llm --help``."""

from loanloom.llm.cli import main

if __name__ == "__main__":
    main()
