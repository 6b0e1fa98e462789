"""Run one text job on the ``documents`` of a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from stockpot.llm import jobs
from stockpot.session import get_submit_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if function.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="stockpot.llm", description=__doc__)
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](get_submit_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
