"""Entry point for ``python -m costlane`` and ``spark-submit``."""

from costlane.cli import main

if __name__ == "__main__":
    main()
