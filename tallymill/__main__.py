"""Run ``python -m tallymill --help`` for the list of commands."""

from tallymill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
