"""Lets ``python -m tallyard.llm`` and ``spark-submit`` run the corpus commands."""

from tallyard.llm.cli import main

if __name__ == "__main__":
    main()
