"""Run one of the text queries over a data folder, and write its result as Parquet under the query's name."""

import argparse
import inspect
from collections.abc import Sequence

from floodrate.llm import queries
from floodrate.session import build_session
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    queries_by_name = {
        name: func
        for name, func in functions
        if "data_dir" in inspect.signature(func).parameters
    }
    parser = argparse.ArgumentParser(prog="floodrate.llm", description=__doc__)
    parser.add_argument(
        "query", choices=[name for name in queries_by_name if not name.startswith("_")]
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](build_session(), args.data_dir)
    write_parquet(result_df, join_path(args.output_dir, args.query))


if __name__ == "__main__":
    main()
