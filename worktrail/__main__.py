"""Entry point for ``python -m worktrail`` and ``spark-submit``."""

from worktrail.cli import main

if __name__ == "__main__":
    main()
