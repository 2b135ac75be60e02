"""The command line: run an audit, publish its dashboard tables, or run one of the ready-made queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from spendlens.plans.audit import audit_csv_folder, run_audit
from spendlens.plans.dashboard import publish_dashboard
from spendlens.queries.catalog import QUERIES
from spendlens.session import build_session
from spendlens.settings import Thresholds


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    audit_parser = subparsers.add_parser(
        "audit", help="run the whole audit and print the paths of its outputs"
    )
    audit_parser.add_argument(
        "input_dir", help="folder with the tables index_pages and fetched_files"
    )
    audit_parser.add_argument("output_dir")
    mode_group = audit_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--evidence",
        action="store_true",
        help="also quote every record from its archived file",
    )
    mode_group.add_argument(
        "--csv-files",
        action="store_true",
        help="input_dir holds downloaded CSV files instead",
    )
    audit_parser.add_argument(
        "--fallback-encoding",
        help="for downloaded files that are not UTF-8; by default skipped",
    )
    audit_parser.add_argument(
        "--derive-remaining", action="store_true", help="fill missing remaining budgets"
    )
    for field in fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        audit_parser.add_argument(
            flag,
            type=field.type,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )
    audit_parser.set_defaults(run=_run_audit)

    dashboard_parser = subparsers.add_parser(
        "dashboard", help="turn an audit's outputs into the tables of a dashboard"
    )
    dashboard_parser.add_argument("audit_dir")
    dashboard_parser.add_argument("output_dir")
    dashboard_parser.set_defaults(run=_run_dashboard)

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save-to",
        help="write the result to this new path as Parquet instead of showing it",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_audit(options: argparse.Namespace) -> None:
    thresholds = Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )
    if options.csv_files:
        audit_fn = partial(
            audit_csv_folder, fallback_encoding=options.fallback_encoding
        )
    else:
        audit_fn = partial(run_audit, with_evidence=options.evidence)
    spark = build_session()
    paths = audit_fn(
        spark,
        options.input_dir,
        options.output_dir,
        thresholds,
        derive_remaining=options.derive_remaining,
    )
    print(json.dumps(paths, indent=2))


def _run_dashboard(options: argparse.Namespace) -> None:
    print(
        json.dumps(
            publish_dashboard(build_session(), options.audit_dir, options.output_dir),
            indent=2,
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](build_session(), options.data_dir)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=60)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    options.run(options)
