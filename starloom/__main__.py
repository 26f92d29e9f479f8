"""Entry point for ``python -m starloom`` and for ``spark-submit``."""

from starloom.cli import main

if __name__ == "__main__":
    main()
