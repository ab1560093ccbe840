"""Run one layer from the command line.

    python -m offerlake bronze  <folder with landing_lines>  <bronze folder>
    python -m offerlake silver  <folder with prints/taps/pays or bronze>  <silver folder>
    python -m offerlake gold    <silver folder>  <gold folder>

Prints one line per output written with its row count.
"""

from __future__ import annotations

import argparse

from offerlake.plans.layers import LAYERS, run_layer
from offerlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="offerlake", description="Run one layer of the offer-engagement lake.")
    parser.add_argument("layer", help=f"one of {', '.join(LAYERS)}")
    parser.add_argument("origin")
    parser.add_argument("destination")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for row in run_layer(spark, args.layer, args.origin, args.destination).collect():
        print(f"{row.layer}\t{row.output}\t{row.rows}")


if __name__ == "__main__":
    main()
