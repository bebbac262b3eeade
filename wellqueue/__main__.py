"""Entry point for ``python -m wellqueue`` and ``spark-submit``."""

from wellqueue.cli import main

if __name__ == "__main__":
    main()
