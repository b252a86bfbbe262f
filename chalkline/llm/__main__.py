"""Run a corpus query from the command line: ``python -m chalkline.llm QUERY --data-dir DIR``."""

from chalkline.cli import build_parser, main
from chalkline.llm.queries import QUERIES

if __name__ == "__main__":
    main(
        parser=build_parser(
            QUERIES, "Prepare a text corpus for training a language model."
        )
    )
