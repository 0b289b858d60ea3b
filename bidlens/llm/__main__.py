"""Entry point for ``python -m bidlens.llm``."""

from bidlens.llm.cli import main

if __name__ == "__main__":
    main()
