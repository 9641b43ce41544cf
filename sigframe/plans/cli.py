"""Command-line signature filter: cell, compound, dose and time lists in, filtered table out.

    python -m sigframe.plans.cli --input SIG_TABLE --output OUT_DIR \\
        [--cells MCF7 A375] [--compounds ID ...] [--doses 10 0.37] [--times 24]

``--input`` is a Parquet signature-metadata table (or a tab-separated file
with ``--tsv``). Each given list is one stage, applied in the order cell,
compound, dose, time; the row count before filtering and after every stage is
printed, computed in one pass. The kept rows are written as Parquet to
``--output``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from sigframe.operators import filters
from sigframe.session import build_session
from sigframe.sources import tables, text_files
from sigframe.sources.sinks import write_table


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--tsv", action="store_true", help="input is a tab-separated file with a header line")
    p.add_argument("--cells", nargs="*")
    p.add_argument("--compounds", nargs="*")
    p.add_argument("--doses", nargs="*", type=float)
    p.add_argument("--times", nargs="*", type=float)
    p.add_argument("--master", default=None, help="default: the launcher's master, else local[*]")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(args.master, "signature-filter")
    if args.tsv:
        sigs = text_files.read_signature_info_tsv(spark, args.input)
    else:
        sigs = tables.read_signature_info(spark, args.input)
    lists = {"cells": args.cells, "compounds": args.compounds, "doses": args.doses, "times": args.times}
    for row in filters.filter_funnel(sigs, **lists).orderBy("step").collect():
        print(f"{row['stage']:>9}: {row['n_rows']} rows")
    write_table(filters.filter_signatures(sigs, **lists), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
