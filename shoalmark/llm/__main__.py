"""Command-line interface: ``python -m shoalmark.llm JOB DATA_DIR [options]``."""

from shoalmark import cli, llm
from shoalmark.llm import jobs

if __name__ == "__main__":
    cli.main(parser=cli.build_parser([jobs], llm))
