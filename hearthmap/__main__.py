"""Entry point for `python -m hearthmap` and `spark-submit`."""

from hearthmap.cli import main

if __name__ == "__main__":
    main()
