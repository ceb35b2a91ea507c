"""Entry point for `python -m skyrisk`."""

from skyrisk.cli import main

if __name__ == "__main__":
    main()
