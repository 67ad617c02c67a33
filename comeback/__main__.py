"""Entry point for ``python -m comeback``. This file can also be passed to ``spark-submit``."""

from comeback.cli import main

if __name__ == "__main__":
    main()
