"""Run one operator over a folder of tables, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from tableproof.llm import plans
from tableproof.plans.catalogue import discover_plans
from tableproof.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected plan."""
    available_plans = discover_plans(plans)
    parser = argparse.ArgumentParser(prog="tableproof.llm", description=__doc__)
    parser.add_argument("plan", choices=sorted(available_plans))
    parser.add_argument("folder", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    report_df = available_plans[args.plan](start_session(args.local), args.folder)
    report_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
