"""CLI entry point for ``python -m wordprior`` and ``spark-submit``."""

from wordprior.cli import main

if __name__ == "__main__":
    main()
