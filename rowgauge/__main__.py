"""Entry point for ``python -m rowgauge`` and ``spark-submit``."""

from rowgauge.cli import main

if __name__ == "__main__":
    main()
