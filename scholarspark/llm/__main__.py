"""Run one corpus operator on a data folder and save its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from scholarspark.llm.queries import REPORTS
from scholarspark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="scholarspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output_dir", help="a folder that does not exist yet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
