"""Entry point of ``python -m seqgrid.llm``."""

from seqgrid.llm.cli import main

if __name__ == "__main__":
    main()
