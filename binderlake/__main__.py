"""Entry point for ``python -m binderlake``, and the application file to pass to ``spark-submit``."""

from binderlake.cli import main

if __name__ == "__main__":
    main()
