"""Entry point for `python -m playtally` and for `spark-submit`."""

from playtally.cli import main

if __name__ == "__main__":
    main()
