"""Apply deliveries of text lines and refresh all sale-day reports together.

``SaleReportStore`` keeps delivered log rows, profiles, quarantined lines and
the reports under one folder.  Every step of a refresh writes a new folder;
the manifest, written last, names the folders that belong together.  Readers
go by the newest complete manifest, so they see all tables change at once, and
a run that stops at any point leaves nothing that is ever read.  The manifest
also lists the delivered files, so a file is applied once, however often its
delivery is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens import schemas
from salelens.plans import reports
from salelens.plans.quality import dedupe_user_info
from salelens.plans.storage import LOG_COLUMNS, UPSERT_USER_PROFILES_SQL, _combined_log_sql, latest_profile_updates
from salelens.session import scratch_path
from salelens.sources import tables, text
from salelens.sources.sinks import merge_by_key, read_snapshot, write_snapshot

REPORT_COLUMNS = "report string, id long, rank long, n long, ratio double"


def sale_reports(log: DataFrame, info: DataFrame, day: str = schemas.SALE_DAY) -> DataFrame:
    """The item and merchant rankings and the gender and age shares as one table."""
    rank, ratio = F.lit(None).cast("long").alias("rank"), F.lit(None).cast("double").alias("ratio")
    found = [
        reports.top_items(log, day).select(F.lit("top_items").alias("report"), F.col("item_id").alias("id"), "rank", "n", ratio),
        reports.top_merchants_young(log, info, day).select(F.lit("top_merchants_young"), "merchant_id", "rank", "n", ratio),
        reports.buyer_gender_share(log, info, day).select(F.lit("buyer_gender_share"), F.col("gender").cast("long"), rank, "n", "ratio"),
        reports.buyer_age_share(log, info, day).select(F.lit("buyer_age_share"), F.col("age_range").cast("long"), rank, "n", "ratio"),
    ]
    return found[0].union(found[1]).union(found[2]).union(found[3])


class SaleReportStore:
    """The tables of the report job under the folder ``root``.

    ``log`` and ``info`` are the log and profiles from before the first
    delivery.  The log is read where it lies, never copied.
    """

    def __init__(self, spark: SparkSession, root: str, log: DataFrame, info: DataFrame):
        self.spark, self.root, self.base_log, self.base_info = spark, root.rstrip("/"), log.select(*LOG_COLUMNS), info

    def _manifest(self) -> dict[str, list[str]]:
        """Folders by table, and delivered file names under ``files``."""
        stored = read_snapshot(self.spark, f"{self.root}/manifest")
        entries: dict[str, list[str]] = {}
        for r in stored.orderBy("table", "entry").collect() if stored is not None else []:
            entries.setdefault(r.table, []).append(r.entry)
        return entries

    def _write(self, df: DataFrame, table: str) -> str:
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _read(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def log(self, entries: dict[str, list[str]] | None = None) -> DataFrame:
        """The base log and all applied log lines."""
        entries = self._manifest() if entries is None else entries
        return self.base_log.unionByName(self._read(entries.get("log", []), schemas.USER_LOG))

    def profiles(self, entries: dict[str, list[str]] | None = None) -> DataFrame:
        """One profile per user, as of the newest applied line."""
        entries = self._manifest() if entries is None else entries
        if "profiles" not in entries:
            return dedupe_user_info(self.base_info).select("user_id", "age_range", "gender")
        return self._read(entries["profiles"], schemas.USER_INFO)

    def quarantine(self) -> DataFrame:
        """Every malformed line of the applied deliveries with its reason."""
        return self._read(self._manifest().get("quarantine", []), "line_id long, file_name string, reason string")

    def reports(self) -> DataFrame:
        """The reports as of the last finished refresh."""
        return self._read(self._manifest().get("reports", []), REPORT_COLUMNS)

    def apply(self, raw: DataFrame) -> DataFrame:
        """Apply the lines of files not seen before, refresh the reports and return them.

        ``raw`` has ``line_id``, ``file_name`` and ``line``.  The number of
        files, not of lines, decides what the session itself holds.
        """
        entries = self._manifest()
        files = {r.file_name for r in raw.select("file_name").distinct().collect()} - set(entries.get("files", []))
        if not files and "reports" in entries:
            return self.reports()
        lines = raw.where(F.col("file_name").isin(sorted(files)))
        entries["log"] = [*entries.get("log", []), self._write(text.load_user_log_text(lines).select(*LOG_COLUMNS), "log")]
        entries["quarantine"] = [*entries.get("quarantine", []), self._write(text.quarantine_raw_lines(lines), "quarantine")]
        updates = latest_profile_updates(lines).select("user_id", "age_range", "gender")
        entries["profiles"] = [self._write(merge_by_key(self.profiles(entries), updates, ["user_id"]), "profiles")]
        # Only sale-day engagement reaches a report: it is read once for all four.
        sale_day = (F.col("time_stamp") == schemas.SALE_DAY) & F.col("action_type").isin(*schemas.ENGAGEMENT_ACTIONS)
        engaged = self._read([self._write(self.log(entries).where(sale_day), "sale_day")], schemas.USER_LOG)
        entries["reports"] = [self._write(sale_reports(engaged, self.profiles(entries)), "reports")]
        entries["files"] = [*entries.get("files", []), *sorted(files)]
        rows = [(table, entry) for table, all_entries in entries.items() for entry in all_entries]
        write_snapshot(self.spark.createDataFrame(rows, "table string, entry string").coalesce(1), f"{self.root}/manifest")
        return self.reports()


def refresh_sale_reports_at(spark: SparkSession, base: str) -> DataFrame:
    """Deliver all raw lines of a folder once and refresh the reports."""
    store = SaleReportStore(spark, scratch_path(spark, "sale-reports"), tables.user_log(spark, base), tables.user_info(spark, base))
    return store.apply(tables.raw_lines(spark, base))


def _refreshed_sql() -> str:
    """The four reports' own SQL over the updated log and profiles."""
    parts = {
        "top_items": ("item_id, rank, n, NULL", reports.TOP_ITEMS_SQL),
        "top_merchants_young": ("merchant_id, rank, n, NULL", reports.TOP_MERCHANTS_YOUNG_SQL),
        "buyer_gender_share": ("CAST(gender AS BIGINT), NULL, n, ratio", reports.BUYER_GENDER_SHARE_SQL),
        "buyer_age_share": ("CAST(age_range AS BIGINT), NULL, n, ratio", reports.BUYER_AGE_SHARE_SQL),
    }
    selects = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {columns} FROM ({sql.replace('user_log', 'updated_log').replace('user_info', 'updated_info')})"
        for name, (columns, sql) in parts.items())
    return f"""
WITH updated_log AS (SELECT * FROM {_combined_log_sql()} AS l), updated_info AS ({UPSERT_USER_PROFILES_SQL})
SELECT report, item_id AS id, CAST(rank AS BIGINT) AS rank, n, CAST(ratio AS DOUBLE) AS ratio FROM ({selects}) AS r(report, item_id, rank, n, ratio)
"""


REFRESH_SALE_REPORTS_SQL = _refreshed_sql()
