"""CLI entry point. Run ``python -m chalkline --help`` for usage."""

from chalkline.cli import main

if __name__ == "__main__":
    main()
