"""Entry point for ``python -m colsift`` and ``spark-submit``."""

from colsift.cli import main

if __name__ == "__main__":
    main()
