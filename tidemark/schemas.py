"""Declared schemas and table specifications.

Every table is read with a declared schema, never an inferred one. A
``TableSpec`` names a table's key, the columns an upsert overwrites and the
columns frozen at first insert; the merge, key checks and warehouse writes are
all driven from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
VOLUME = T.DecimalType(18, 4)
SCORE = T.DecimalType(5, 2)
ADJUSTMENT = T.DecimalType(9, 4)

# Risk tier labels, best to worst.
TIER_1 = "Tier 1 - Optimal"
TIER_2 = "Tier 2 - Monitor"
TIER_3 = "Tier 3 - Critical"

# Column length limits of the warehouse's text columns.
MAX_SYMBOL_LENGTH = 50
MAX_NAME_LENGTH = 255
MAX_RUN_ID_LENGTH = 100


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


ASSET_MASTER = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("company_name", T.StringType()),
    _f("created_at_timestamp", T.TimestampNTZType()),
    _f("pipeline_run_id", T.StringType()),
])

MARKET_BARS = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("trading_date", T.DateType()),
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("created_at_timestamp", T.TimestampNTZType()),
    _f("pipeline_run_id", T.StringType()),
])

GOVERNANCE_AUDITS = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("audit_date", T.DateType()),
    _f("internal_score", SCORE),
    _f("environmental_score", SCORE),
    _f("social_score", SCORE),
    _f("governance_score", SCORE),
    _f("operational_risk_tier", T.StringType()),
    _f("created_at_timestamp", T.TimestampNTZType()),
    _f("pipeline_run_id", T.StringType()),
])

EOD_RUNS = T.StructType([
    _f("run_id", T.StringType()),
    _f("desk", T.StringType()),
    _f("run_date", T.DateType()),
    _f("started_at", T.TimestampNTZType()),
    _f("finished_at", T.TimestampNTZType()),
])

WATCH_LISTS = T.StructType([
    _f("run_id", T.StringType()),
    _f("list_pos", T.IntegerType()),
    _f("trading_symbol", T.StringType()),
])

PRICE_FEED = T.StructType([
    _f("payload_id", T.LongType()),
    _f("run_id", T.StringType()),
    _f("requested_symbol", T.StringType()),
    _f("landed_at", T.TimestampNTZType()),
    _f("record_pos", T.IntegerType()),
    _f("record", T.StringType()),
])

SYMBOL_FEED = T.StructType([
    _f("payload_id", T.LongType()),
    _f("run_id", T.StringType()),
    _f("landed_at", T.TimestampNTZType()),
    _f("record_pos", T.IntegerType()),
    _f("record", T.StringType()),
])

FALLBACK_NAMES = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("company_name", T.StringType()),
])

SCORE_BASELINES = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("base_score", SCORE),
])

ASSESSMENTS = T.StructType([
    _f("trading_symbol", T.StringType()),
    _f("audit_date", T.DateType()),
    _f("adjustment", ADJUSTMENT),
    _f("environmental_uplift", ADJUSTMENT),
    _f("social_uplift", ADJUSTMENT),
    _f("assessed_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "asset_master": ASSET_MASTER,
    "market_bars": MARKET_BARS,
    "governance_audits": GOVERNANCE_AUDITS,
    "eod_runs": EOD_RUNS,
    "watch_lists": WATCH_LISTS,
    "price_feed": PRICE_FEED,
    "symbol_feed": SYMBOL_FEED,
    "fallback_names": FALLBACK_NAMES,
    "score_baselines": SCORE_BASELINES,
    "assessments": ASSESSMENTS,
}

# Fields of one price record in a landed price payload.
PRICE_RECORD_FIELDS = ("trading_symbol", "date", "open", "high", "low", "close", "volume")

# Fields of one record in a landed symbol-list payload that the loads use.
SYMBOL_RECORD_FIELDS = ("trading_symbol", "registrant_name", "company_name")


@dataclass(frozen=True)
class TableSpec:
    """How a warehouse table is keyed and upserted."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    updated: tuple[str, ...]
    frozen: tuple[str, ...]
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ASSET_SPEC = TableSpec(
    name="asset_master",
    schema=ASSET_MASTER,
    keys=("trading_symbol",),
    updated=("company_name", "pipeline_run_id"),
    frozen=("created_at_timestamp",),
)

BARS_SPEC = TableSpec(
    name="market_bars",
    schema=MARKET_BARS,
    keys=("trading_symbol", "trading_date"),
    updated=("close_price", "volume", "pipeline_run_id"),
    frozen=("open_price", "high_price", "low_price", "created_at_timestamp"),
    date_column="trading_date",
)

AUDITS_SPEC = TableSpec(
    name="governance_audits",
    schema=GOVERNANCE_AUDITS,
    keys=("trading_symbol", "audit_date"),
    updated=("internal_score", "operational_risk_tier", "pipeline_run_id"),
    frozen=("environmental_score", "social_score", "governance_score", "created_at_timestamp"),
    date_column="audit_date",
)

WAREHOUSE_SPECS = {s.name: s for s in (ASSET_SPEC, BARS_SPEC, AUDITS_SPEC)}

REPORT_COLUMNS = [
    "trading_symbol", "company_name", "trading_date", "close_price", "stddev_30d",
    "avg_30d", "volatility_percentage", "internal_score", "operational_risk_tier",
    "is_compliance_violation",
]

REPORT_SPEC = TableSpec(
    name="exception_report",
    schema=T.StructType([
        _f("trading_symbol", T.StringType()),
        _f("company_name", T.StringType()),
        _f("trading_date", T.DateType()),
        _f("close_price", PRICE),
        _f("stddev_30d", T.DoubleType()),
        _f("avg_30d", T.DoubleType()),
        _f("volatility_percentage", T.DoubleType()),
        _f("internal_score", SCORE),
        _f("operational_risk_tier", T.StringType()),
        _f("is_compliance_violation", T.IntegerType()),
    ]),
    keys=("trading_symbol", "trading_date"),
    updated=(),
    frozen=(),
    date_column="trading_date",
)
