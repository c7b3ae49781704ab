"""Entry point for ``python -m seqgrid`` and ``spark-submit``."""

from seqgrid.cli import main

if __name__ == "__main__":
    main()
