"""Entry point for ``python -m factloom`` and spark-submit."""

from factloom.cli import main

if __name__ == "__main__":
    main()
