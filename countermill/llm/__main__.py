"""Run one corpus operator over an archive: ``python -m countermill.llm PLAN ARCHIVE OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from countermill.llm import plans

PLANS = {
    name: function
    for name, function in inspect.getmembers(plans, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "countermill.llm", description="Corpus operators on Spark."
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "archive", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"countermill {args.plan}").getOrCreate()
    PLANS[args.plan](spark, args.archive).write.parquet(args.output)


if __name__ == "__main__":
    main()
