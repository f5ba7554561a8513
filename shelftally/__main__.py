"""Entry point for `python -m shelftally`."""

from shelftally.cli import main

if __name__ == "__main__":
    main()
