"""Entry point for ``python -m playlore`` and ``spark-submit``."""

from playlore.cli import main

if __name__ == "__main__":
    main()
