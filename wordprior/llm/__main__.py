"""CLI entry point for ``python -m wordprior.llm`` and ``spark-submit``."""

from wordprior.llm.cli import main

if __name__ == "__main__":
    main()
