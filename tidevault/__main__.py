"""Entry point for `python -m tidevault` and for `spark-submit`."""

from tidevault.cli import main

if __name__ == "__main__":
    main()
