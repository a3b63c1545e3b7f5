"""Entry point for ``python -m facetframe``."""

from facetframe.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
