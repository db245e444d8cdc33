"""``python -m gatecast``; this file can also be given to ``spark-submit``."""

from gatecast.cli import main

if __name__ == "__main__":
    main()
