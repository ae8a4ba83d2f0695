"""Entry point for ``python -m fleettally`` and ``spark-submit``."""

from fleettally.cli import main

if __name__ == "__main__":
    main()
