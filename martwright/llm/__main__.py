"""Entry point for ``python -m martwright.llm``: runs the library's CLI with the corpus jobs."""

from martwright.cli import main

if __name__ == "__main__":
    main(modules=["martwright.llm.jobs"])
