"""Entry point for `python -m cartload` and for spark-submit."""

from cartload.cli import main

if __name__ == "__main__":
    main()
