"""``python -m gatecast.llm``."""

from gatecast.llm.cli import main

if __name__ == "__main__":
    main()
