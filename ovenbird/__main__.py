"""Entry point for ``python -m ovenbird`` and for ``spark-submit``."""

from ovenbird.cli import main

if __name__ == "__main__":
    main()
