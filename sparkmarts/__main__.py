"""Entry point for ``python -m sparkmarts`` and for ``spark-submit``."""

from sparkmarts.cli import main

if __name__ == "__main__":
    main()
