"""Entry point for ``python -m wavepool``. This file can also be passed to ``spark-submit``."""

from wavepool.cli import main

if __name__ == "__main__":
    main()
