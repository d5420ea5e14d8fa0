"""Entry point for ``python -m emberline.llm`` and ``spark-submit``."""

from emberline.llm.cli import main

if __name__ == "__main__":
    main()
