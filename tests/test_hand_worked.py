"""Metric tables of four accounts, worked out by hand, and CSV files that keep values as they are."""

import datetime as dt
from decimal import Decimal

from funnelcraft.operators import metrics, quality, retention
from funnelcraft.operators.model import FunnelModel
from funnelcraft.sources.files import read_csv_records, write_raw_csv, write_single_csv
from funnelcraft.sources.tables import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA

D, T = dt.date, dt.datetime.fromisoformat


def frames(spark):
    seen = T("2026-03-01 00:00:00")
    users = [(1, D(2025, 9, 1), "France", "Free", "Mobile", "1-10", "Organic", seen),
             (2, D(2025, 9, 10), "France", "Pro", "Desktop", "1-10", "Organic", seen),
             (3, D(2025, 10, 5), "Spain", "Free", "Mobile", "201+", "Email", seen),
             (4, D(2026, 2, 15), "Spain", "Free", "Tablet", "201+", "Email", seen)]
    events = [(1, "2025-09-01 08:00:00", "signup"), (1, "2025-09-01 09:00:00", "onboarding_started"), (1, "2025-09-04 09:00:00", "onboarding_completed"),
              (1, "2025-09-06 09:00:00", "core_feature_used"), (1, "2025-09-21 09:00:00", "subscription_started"), (1, "2025-09-25 09:00:00", "report_created"),
              (2, "2025-09-10 08:00:00", "signup"), (2, "2025-09-18 00:00:00", "onboarding_completed"), (2, "2025-10-05 10:00:00", "subscription_cancelled"),
              (3, "2025-10-05 08:00:00", "signup"), (3, "2025-10-06 08:00:00", "onboarding_started"), (3, "2025-10-12 23:59:59", "onboarding_completed"),
              (3, "2025-10-15 08:00:00", "core_feature_used"), (4, "2026-02-15 08:00:00", "signup"), (4, "2026-02-28 08:00:00", "report_created"),
              (9, "2025-12-01 08:00:00", "invite_sent")]
    rows = [(k, user, T(at), name, T(at)) for k, (user, at, name) in enumerate(events)]
    return spark.createDataFrame(users, APP_USERS_SCHEMA), spark.createDataFrame(rows, APP_EVENTS_SCHEMA)


def picked(df, *columns):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]


def test_headline_tables(spark):
    # Accounts made up for the test. 1 reaches everything, 2 completes a day late, 3 in the last second of
    # day 7, and 4 signed up too late to be eligible.
    model = FunnelModel(*frames(spark))
    assert picked(metrics.kpi_summary(model.user_funnel), "metric_value", "denominator") == [(0.6667, 3), (0.3333, 3), (0.3333, 3), (1.0, 2)]
    assert picked(metrics.funnel(model.user_funnel), "users", "pct_of_previous_stage") == [(3, None), (2, 0.6667), (3, 1.5), (2, 0.6667), (1, 0.5)]
    assert picked(metrics.monthly_trends(model.user_funnel), "signups", "eligible_users", "activation_rate", "activation_rate_change_pp") == [
        (2, 2, 0.5, None), (1, 1, 1.0, 50.0), (1, 0, None, None)]


def test_retention_stops_where_observation_stops(spark):
    cells = picked(retention.cohort_retention(FunnelModel(*frames(spark))), "cohort_month", "retained_users")
    assert [n for month, n in cells if month == D(2025, 9, 1)] == [1, 1, 1, 1, 0, 0, 0, 0]  # a cancellation is no activity
    assert [n for month, n in cells if month == D(2025, 10, 1)] == [1, 1, 0, 0, 0, 0, 0, 0]
    assert [n for month, n in cells if month == D(2026, 2, 1)] == [0]


def test_segments(spark):
    funnel = FunnelModel(*frames(spark)).user_funnel
    assert ("Organic", 2, 1, 0.5) in picked(metrics.segment_activation(funnel), "segment_value", "eligible_users", "activated_users", "activation_rate")
    assert ("201+", 1, 0, 0.0) in picked(metrics.segment_conversion(funnel), "segment_value", "eligible_users", "converted_users", "conversion_rate")


def test_integrity_counts(spark):
    assert [n for _, n in picked(quality.integrity_report(*frames(spark)), "check_name", "problems")] == [0, 0, 0, 0, 1, 0, 0, 0, 1]


def test_csv_keeps_spaces_quotes_and_nulls(spark, tmp_path):
    rows = [("Mobile",), ("Mobile ",), (" x",), ('say "hi", you',), ("two\nlines",), (None,)]
    df = spark.createDataFrame(rows, "value string").selectExpr("value", "1 as n")
    for name, write in (("raw", lambda to: write_raw_csv(df, to, df.columns)), ("single", lambda to: write_single_csv(df, to))):
        write(str(tmp_path / name))
        assert sorted(map(str, (r.value for r in read_csv_records(spark, str(tmp_path / name)).collect()))) == sorted(str(v) for v, in rows)
