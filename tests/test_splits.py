import datetime as dt
from decimal import Decimal

from tidemark.plans.splits import split_adjusted_report, with_split_factor


def bars(spark, closes, symbol="A"):
    rows = [(symbol, dt.date(2026, 1, 1) + dt.timedelta(days=k), None if c is None else Decimal(c)) for k, c in enumerate(closes)]
    return spark.createDataFrame(rows, "trading_symbol string, trading_date date, close_price decimal(12,4)")


def test_later_splits_scale_earlier_closes(spark):
    found = with_split_factor(bars(spark, [90, None, 30, 0, 29, 290, 145, "76.33"])).orderBy("trading_date").collect()
    # A third, ten times as much, half; the last change is just outside 5 %.
    assert [r.split_factor for r in found] == [10 / 6, 10 / 6, 5, 5, 5, 0.5, 1, 1]


def test_a_split_is_no_violation_but_a_fall_is(spark):
    assets = spark.createDataFrame([("A", "A"), ("B", "B")], "trading_symbol string, company_name string")
    both = bars(spark, [100, 100, 50, 50]).unionByName(bars(spark, [100, 100, 60, 60], "B"))
    audits = both.selectExpr("trading_symbol", "trading_date audit_date", "cast(10 as decimal(5,2)) internal_score", "'x' operational_risk_tier")
    found = split_adjusted_report(both, assets, audits).orderBy("trading_symbol", "trading_date").collect()
    assert [(r.is_compliance_violation, r.raw_violation) for r in found] == [(0, 0), (0, 0), (0, 1), (0, 1)] + [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert found[3].volatility_percentage == 0 and found[3].adjusted_close == 50
