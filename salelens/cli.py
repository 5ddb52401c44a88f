"""Command-line entry points taking input and output paths.

Run with ``spark-submit -m``-style invocation or plain ``python -m salelens.cli``::

    python -m salelens.cli top-items LOG OUT [--day 1111] [--k 100] [--codec gzip]
    python -m salelens.cli top-merchants-young LOG INFO OUT [--strict] [--k 100]
    python -m salelens.cli buyer-demographics LOG INFO OUT
    python -m salelens.cli pair-features TRAIN LOG INFO OUT
    python -m salelens.cli repeat-buyer-model TRAIN LOG INFO OUT
    python -m salelens.cli score-candidates TRAIN TEST LOG INFO OUT
    python -m salelens.cli parse-lines RAW OUT
    python -m salelens.cli top-items-from-text TEXT OUT [--day 1111] [--k 100]
    python -m salelens.cli ingest-log RAW LOG_TABLE QUARANTINE_TABLE

Inputs are Parquet tables or comma-separated files with a header (chosen by
the ``.csv`` suffix), read with the declared schemas.  ``RAW`` is a
``raw_lines`` Parquet table or a folder of delivered text files.  Outputs
that may be rerun after a failure are written as a new numbered version
(``OUT/v=<n>``), so a rerun starts clean without touching earlier output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import DataFrame, Observation, SparkSession

from salelens.session import RECOMMENDED_CONF
from salelens.sources.files import is_delimited, read_table_file


def get_session(app: str = "salelens") -> SparkSession:
    """The session of ``spark-submit``, or a local one when run as a plain script."""
    builder = SparkSession.builder.appName(app)
    if "spark.master" not in dict(SparkConf().getAll()):
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Line counts of the comma-separated files that this run reads, by path.
_COUNTS: dict[str, Observation] = {}


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table; the bad lines of a comma-separated file are counted and reported at the end."""
    if not is_delimited(path):
        return read_table_file(spark, path, name)
    _COUNTS[path] = Observation()
    return read_table_file(spark, path, name, counts=_COUNTS[path])


def _report_bad_lines() -> None:
    while _COUNTS:
        path, counts = _COUNTS.popitem()
        if counts.get["bad_lines"]:
            print(f"{path}: left out {counts.get['bad_lines']} malformed of {counts.get['lines']} lines", file=sys.stderr)


def _next_version(spark: SparkSession, out: str) -> str:
    from salelens.sources.sinks import next_version

    return f"{out.rstrip('/')}/v={next_version(spark, out)}"


def cmd_top_items(spark: SparkSession, a) -> None:
    from salelens.plans.reports import top_items
    from salelens.sources.sinks import write_ranked_report

    ranked = top_items(_read(spark, a.log, "user_log"), a.day, a.k)
    write_ranked_report(ranked, _next_version(spark, a.out), "item_id", None if a.codec == "none" else a.codec)


def cmd_top_merchants_young(spark: SparkSession, a) -> None:
    from salelens.plans.reports import top_merchants_young
    from salelens.sources.sinks import write_merchant_report

    ranked = top_merchants_young(_read(spark, a.log, "user_log"), _read(spark, a.info, "user_info"),
                                 a.day, a.k, strict=a.strict)
    write_merchant_report(ranked, _next_version(spark, a.out))


def cmd_buyer_demographics(spark: SparkSession, a) -> None:
    from salelens.plans.reports import buyer_demographics, demographics_report_lines
    from salelens.sources.sinks import write_lines

    demo = buyer_demographics(_read(spark, a.log, "user_log"), _read(spark, a.info, "user_info"), a.day)
    write_lines(demographics_report_lines(demo), _next_version(spark, a.out), ["section", "bucket"])


def cmd_pair_features(spark: SparkSession, a) -> None:
    from salelens.plans.features import pair_features
    from salelens.sources.sinks import write_csv

    pf = pair_features(_read(spark, a.train, "train_pairs"), _read(spark, a.log, "user_log"),
                       _read(spark, a.info, "user_info"))
    write_csv(pf, _next_version(spark, a.out))


def cmd_repeat_buyer_model(spark: SparkSession, a) -> None:
    from salelens.plans.model import repeat_buyer_model
    from salelens.sources.sinks import write_single_csv

    out = _next_version(spark, a.out)
    best = repeat_buyer_model(_read(spark, a.train, "train_pairs"), _read(spark, a.log, "user_log"),
                              _read(spark, a.info, "user_info"), features_path=f"{out}/features",
                              sweep_path=f"{out}/sweep", seed=a.seed)
    write_single_csv(best, f"{out}/best")


def cmd_score_candidates(spark: SparkSession, a) -> None:
    from salelens.plans.model import publish_scores, score_candidates

    scores = score_candidates(_read(spark, a.train, "train_pairs"), _read(spark, a.test, "test_pairs"),
                              _read(spark, a.log, "user_log"), _read(spark, a.info, "user_info"),
                              seed=a.seed)
    out = a.out.rstrip("/")
    publish_scores(spark, scores, f"{out}/predictions", _next_version(spark, f"{out}/submission"))


def _raw_lines(spark: SparkSession, path: str):
    from salelens.sources.text import read_text_lines

    if path.rstrip("/").endswith(".parquet"):
        return _read(spark, path, "raw_lines")
    return read_text_lines(spark, path)


def cmd_parse_lines(spark: SparkSession, a) -> None:
    from salelens.sources.text import classify_lines, write_parsed

    out = _next_version(spark, a.out)
    write_parsed(classify_lines(_raw_lines(spark, a.raw)), f"{out}/rows", f"{out}/quarantine")


def cmd_top_items_from_text(spark: SparkSession, a) -> None:
    from salelens.plans.text_reports import read_log_text_files, top_items_from_text, unusable_log_line_counts
    from salelens.sources.sinks import write_ranked_report, write_single_csv

    lines = read_log_text_files(spark, a.text) if not a.text.rstrip("/").endswith(".parquet") \
        else _read(spark, a.text, "raw_lines")
    out = _next_version(spark, a.out)
    write_ranked_report(top_items_from_text(lines, a.day, a.k), f"{out}/ranking", "item_id", None)
    write_single_csv(unusable_log_line_counts(lines, a.day), f"{out}/skipped_lines")


def cmd_ingest_log(spark: SparkSession, a) -> None:
    from salelens.plans.storage import ingest_log_delivery

    written = ingest_log_delivery(spark, _raw_lines(spark, a.raw), a.log_table, a.quarantine_table)
    print("ingested:", ", ".join(written) if written else "nothing new")


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salelens", description="Shop behaviour-log analytics on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("top-items", help="top k sale-day engagement items as 'rank:item_id,n' lines")
    s.add_argument("log"), s.add_argument("out")
    s.add_argument("--day", default="1111"), s.add_argument("--k", type=int, default=100)
    s.add_argument("--codec", default="gzip", help="text compression codec, or 'none'")
    s.set_defaults(func=cmd_top_items)

    s = sub.add_parser("top-merchants-young", help="top k merchants of young users' sale-day engagement")
    s.add_argument("log"), s.add_argument("info"), s.add_argument("out")
    s.add_argument("--day", default="1111"), s.add_argument("--k", type=int, default=100)
    s.add_argument("--strict", action="store_true", help="only users whose profile says age band 1-3")
    s.set_defaults(func=cmd_top_merchants_young)

    s = sub.add_parser("buyer-demographics", help="gender and age-band shares of sale-day buyers")
    s.add_argument("log"), s.add_argument("info"), s.add_argument("out"), s.add_argument("--day", default="1111")
    s.set_defaults(func=cmd_buyer_demographics)

    s = sub.add_parser("pair-features", help="ten features per labelled pair, one CSV file")
    s.add_argument("train"), s.add_argument("log"), s.add_argument("info"), s.add_argument("out")
    s.set_defaults(func=cmd_pair_features)

    s = sub.add_parser("repeat-buyer-model", help="features, size sweep and the best ensemble size")
    s.add_argument("train"), s.add_argument("log"), s.add_argument("info"), s.add_argument("out")
    s.add_argument("--seed", type=int, default=0)
    s.set_defaults(func=cmd_repeat_buyer_model)

    s = sub.add_parser("score-candidates", help="repeat-purchase probability of every unlabelled pair")
    s.add_argument("train"), s.add_argument("test"), s.add_argument("log"), s.add_argument("info"), s.add_argument("out")
    s.add_argument("--seed", type=int, default=0)
    s.set_defaults(func=cmd_score_candidates)

    s = sub.add_parser("parse-lines", help="typed log and profile rows plus quarantined lines of a delivery")
    s.add_argument("raw"), s.add_argument("out")
    s.set_defaults(func=cmd_parse_lines)

    s = sub.add_parser("top-items-from-text", help="top k sale-day items straight from raw log text lines")
    s.add_argument("text"), s.add_argument("out")
    s.add_argument("--day", default="1111"), s.add_argument("--k", type=int, default=100)
    s.set_defaults(func=cmd_top_items_from_text)

    s = sub.add_parser("ingest-log", help="append delivered log files to a log table exactly once")
    s.add_argument("raw"), s.add_argument("log_table"), s.add_argument("quarantine_table")
    s.set_defaults(func=cmd_ingest_log)
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = get_session(f"salelens-{args.command}")
    args.func(spark, args)
    _report_bad_lines()
    return 0


if __name__ == "__main__":
    sys.exit(main())
