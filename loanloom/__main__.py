"""Entry point for ``python -m loanloom`` and for ``spark-submit``."""

from loanloom.cli import main

if __name__ == "__main__":
    main()
