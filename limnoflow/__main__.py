"""Entry point for ``python -m limnoflow`` and ``spark-submit``."""

from limnoflow.cli import main

if __name__ == "__main__":
    main()
