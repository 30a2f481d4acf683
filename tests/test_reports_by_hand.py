"""Leaderboard, adoption, order of milestones, derived comparisons and exports, with results worked out by hand.

All accounts and metric tables are made up for the tests.
"""

import datetime as dt
import os

import pytest

from funnelcraft.operators import insights, metrics, model, quality, sequence
from funnelcraft.operators.metrics import EARLY_GROUP, OTHER_GROUP
from funnelcraft.plans import io_jobs
from funnelcraft.sources.tables import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA
from tests.test_hand_worked import frames, picked

D, T = dt.date, dt.datetime.fromisoformat
YES, NO = True, False


def board(spark):
    """Cells of 4, 2, 2, 1 and 3 eligible accounts; the last account isn't eligible."""
    cells = [("Email", "Mobile", "ab", "a"), ("Email", "Desktop", "a", ""), ("Social", None, "ab", "ab"), ("Organic", "Mobile", "a", ""), ("Paid Search", "Tablet", "", "")]
    sizes = [4, 2, 2, 1, 3]
    rows = [(c, d, YES, "abcd"[k] in active, "abcd"[k] in paid) for (c, d, active, paid), n in zip(cells, sizes) for k in range(n)]
    rows.append(("Organic", "Mobile", NO, YES, YES))
    return metrics.top_segments(spark.createDataFrame(rows, "acquisition_channel string, device string, is_eligible boolean, is_activated boolean, converted boolean"), min_users=2)


def test_leaderboard_ties_null_and_small_cells(spark):
    # Half of all twelve eligible accounts are active, the one in the dropped cell included.
    assert picked(board(spark), "segment_combination", "eligible_users", "activated_users", "activation_rate", "conversion_rate", "gap_vs_overall_pp", "activation_rank") == [
        (None, 2, 2, 1.0, 1.0, 50.0, 1), ("Email / Desktop", 2, 1, 0.5, 0.0, 0.0, 2), ("Email / Mobile", 4, 2, 0.5, 0.25, 0.0, 2), ("Paid Search / Tablet", 3, 0, 0.0, 0.0, -50.0, 4)]


def test_leaderboard_extremes_and_spread(spark):
    assert picked(insights.leaderboard_extremes(board(spark)), "which", "position", "segment_combination") == [
        ("top", 1, None), ("top", 2, "Email / Desktop"), ("top", 3, "Email / Mobile"),
        ("bottom", 1, "Email / Desktop"), ("bottom", 2, "Email / Mobile"), ("bottom", 3, "Paid Search / Tablet")]
    assert picked(insights.combo_spread(board(spark)), "best_combination", "worst_combination", "spread_pp") == [(None, "Paid Search / Tablet", 100.0)]
    tied = board(spark).where("activation_rate = 0.5")
    assert picked(insights.combo_spread(tied), "best_combination", "worst_combination", "spread_pp") == [("Email / Desktop", "Email / Desktop", 0.0)]
    assert insights.combo_spread(tied.limit(0)).count() == 0 == insights.leaderboard_extremes(tied.limit(0)).count()


def test_adoption_and_its_gaps(spark):
    rows = [(YES, YES, YES, YES, NO), (YES, YES, YES, YES, YES), (YES, YES, YES, NO, NO), (YES, YES, NO, NO, YES), (NO, YES, YES, YES, YES), (YES, NO, NO, YES, YES)]
    adoption = metrics.feature_adoption(spark.createDataFrame(
        rows, "is_eligible boolean, is_activated boolean, adopted_core_feature_early boolean, retained_week_4 boolean, converted boolean"))
    assert picked(adoption, "adoption_group", "users", "share_of_activated", "week_4_retention_rate", "conversion_rate") == [
        (EARLY_GROUP, 3, 0.75, 0.6667, 0.3333), (OTHER_GROUP, 1, 0.25, 0.0, 1.0)]
    assert picked(insights.adoption_gaps(adoption), "conversion_gap_pp", "retention_gap_pp") == [(-66.7, 66.7)]
    for wrong in (adoption.limit(1), adoption.union(adoption.limit(1))):
        with pytest.raises(Exception, match="exactly once"):
            insights.adoption_gaps(wrong).collect()


def milestones(spark, rows):
    """Eligible, the four reach flags, and the days after signup of the first start, completion, core use and subscription."""
    at = lambda day: None if day is None else dt.datetime(2025, 9, 1, 12) + dt.timedelta(days=day)
    return spark.createDataFrame([(D(2025, 9, 1), *flags, *map(at, days), *more) for flags, days, more in rows], (
        "signup_date date, is_eligible boolean, started_onboarding boolean, completed_onboarding boolean, used_core_feature boolean, converted boolean, "
        "first_onboarding_started timestamp_ntz, first_onboarding_completed timestamp_ntz, first_core_feature_used timestamp_ntz, first_subscription_started timestamp_ntz, "
        "is_activated boolean, retained_week_4 boolean"))


def test_milestones_out_of_order(spark):
    more = (YES, YES)
    rows = [((YES, YES, YES, YES, NO), (1, 1, 0, None), more),  # started and completed at once is in order; core use before is not
            ((YES, NO, YES, YES, YES), (None, 2, 3, 4), more),  # never started
            ((YES, NO, NO, NO, YES), (None, None, None, 5), more),  # paid without core use
            ((NO, NO, YES, YES, YES), (None, 3, 2, 1), more),  # not eligible
            ((YES, NO, NO, NO, NO), (None, None, 40, None), more)]  # too late to count as reached
    assert picked(sequence.order_violations(milestones(spark, rows)), "pair_order", "later_event", "users", "pct_of_eligible") == [
        (1, "onboarding_completed", 1, 0.25), (2, "core_feature_used", 1, 0.25), (3, "subscription_started", 1, 0.25)]


def test_adoption_windows(spark):
    rows = [((YES, YES, YES, YES, YES), (0, 1, 7, 9), (YES, YES)), ((YES, YES, YES, YES, YES), (0, 1, 8, 9), (YES, NO)),
            ((YES, YES, YES, NO, NO), (0, 1, None, None), (YES, YES)), ((YES, YES, YES, YES, YES), (0, 9, 1, 9), (NO, YES))]
    assert picked(sequence.adoption_window_sensitivity(milestones(spark, rows)), "window_days", "adopted", "users", "conversion_rate", "week_4_retention_rate") == [
        (7, YES, 1, 1.0, 1.0), (7, NO, 2, 0.5, 0.5), (28, YES, 2, 1.0, 0.5), (28, NO, 1, 0.0, 1.0)]


def test_trend_comparisons(spark):
    rows = [(D(2025, 9, 1), "Sep 2025", 200, 200, 0.5, None), (D(2025, 10, 1), "Oct 2025", 250, 240, 0.45, -5.0),
            (D(2025, 11, 1), "Nov 2025", 310, 0, None, -9.0), (D(2025, 12, 1), "Dec 2025", 333, 10, 0.5205, 2.1)]
    trend = spark.createDataFrame(rows, "signup_month date, month_label string, signups long, eligible_users long, activation_rate double, activation_rate_change_pp double")
    trend = trend.withColumn("activation_rate", trend.activation_rate.cast("decimal(10,4)"))
    assert picked(insights.signup_growth(trend), "growth_pct", "months") == [(66.5, "Sep 2025 to Dec 2025")]
    assert picked(insights.activation_change(trend), "change_pp") == [(2.0,)]  # 2.0499999... as a double
    assert picked(insights.worst_monthly_drop(trend), "worst_change_pp") == [(-5.0,)]
    none = trend.where("eligible_users = 0")
    assert insights.signup_growth(none).count() == insights.activation_change(none).count() == 0


@pytest.mark.parametrize("rates, worst", [((None, 0.8, 0.6, 0.6, 0.1), ("c", 0.6, 30, 0.6)), ((None, 0.8, 0.6, 0.5, 0.1), ("d", 0.5, 40, 0.1)),
                                          ((None, None, None, 1.5, None), ("d", 1.5, 40, None)), ((None, None, None, None, 0.1), None)])
def test_worst_funnel_step(spark, rates, worst):
    rows = [(k + 1, "abcde"[k], rate, 10 * (k + 1)) for k, rate in enumerate(rates)]
    funnel = spark.createDataFrame(rows, "stage_order int, stage_name string, pct_of_previous_stage double, users_lost_at_step long")
    assert picked(insights.worst_funnel_step(funnel), "stage_name", "pct_of_previous_stage", "users_lost", "next_stage_pass_rate") == ([worst] if worst else [])


def test_checkpoints_and_percentages(spark):
    grid = spark.createDataFrame([(D(2025, m, 1), w) for m in (10, 9) for w in range(1, 6)], "cohort_month date, week_number int")
    assert picked(insights.retention_checkpoints(grid), "cohort_month", "week_number") == [(D(2025, m, 1), w) for m in (9, 10) for w in (1, 4)]
    rates = spark.createDataFrame([("a", 0.5205, 1), ("b", 0.4045, 2), ("c", None, 3)], "name string, rate double, n int")
    assert list(map(tuple, insights.as_percentages(rates, ["name", "rate", "absent"], ["rate"]).collect())) == [("a", 52.0), ("b", 40.5), ("c", None)]


def user(key, signup, device="Mobile", plan="Free", exported="2026-03-01 00:00:00"):
    return key, signup, "France", plan, device, "1-10", "Organic", T(exported)


def events_of(spark, rows):
    return spark.createDataFrame([(k if key is None else key, who, T(at), name, T("2026-03-01 00:00:00")) for k, (who, at, name, key) in enumerate(rows, 1000)], APP_EVENTS_SCHEMA)


def test_activity_in_a_window_and_observed_accounts(spark):
    users = spark.createDataFrame([user(1, D(2025, 9, 1)), user(2, D(2025, 9, 1)), user(3, D(2025, 9, 2)), user(4, None)], APP_USERS_SCHEMA)
    events = events_of(spark, [(1, "2025-09-22 23:59:59", "signup", None), (1, "2025-09-23 00:00:00", "report_created", 7), (1, "2025-09-23 00:00:00", "report_created", 7),
                               (1, "2025-09-29 23:59:59", "invite_sent", None), (1, "2025-09-25 10:00:00", "subscription_cancelled", None),
                               (2, "2025-09-25 10:00:00", "subscription_cancelled", None)])
    assert picked(model.window_activity(users, events).orderBy("user_id"), "user_id", "window_events", "retained") == [(1, 2, YES), (2, 0, NO), (3, 0, NO)]
    # The data end on 29 September, 28 days after the first accounts signed up.
    assert picked(model.eligible_cohort(users, events).orderBy("user_id"), "user_id", "is_eligible") == [(1, YES), (2, YES), (3, NO)]


def test_accounts_against_events(spark):
    users = spark.createDataFrame([user(1, D(2025, 9, 10)), user(1, D(2025, 9, 10), None, "Pro"), user(2, D(2025, 9, 5)), user(3, None, None),
                                   user(5, D(2025, 9, 7), "Mobile "), user(6, D(2025, 9, 8))], APP_USERS_SCHEMA)
    events = events_of(spark, [(1, "2025-09-10 08:00:00", "signup", None), (1, "2025-09-09 23:59:59", "report_created", None), (2, "2025-09-06 08:00:00", "onboarding_completed", None),
                               (3, "2025-09-06 08:00:00", "onboarding_completed", None), (3, "2025-09-06 09:00:00", "onboarding_started", None), (3, "2025-09-06 09:00:00", "Signup", None),
                               (4, "2025-09-06 10:00:00", "onboarding_started", None), (4, "2025-09-06 10:00:00", "onboarding_completed", None),
                               (5, "2025-09-07 08:00:00", "signup", None), (None, "2025-09-08 08:00:00", "signup", None)])
    problems = lambda df: df.first().problems
    assert problems(quality.events_before_signup(users, events)) == 2  # once per account row of account 1
    assert problems(quality.users_missing_event(users, events)) == 3  # accounts 2, 3 and 6
    assert problems(quality.completed_before_started(events)) == 2  # account 2 never started, 3 started later
    assert picked(quality.volume_profile(users, events), "total_users", "total_events", "events_per_user", "users_with_signup_only", "first_signup", "last_signup", "last_event") == [
        (6, 10, 1.7, 2, D(2025, 9, 5), D(2025, 9, 10), D(2025, 9, 10))]
    shares = picked(quality.segment_distribution(users), "segment", "value", "users", "pct")
    assert [s for s in shares if s[0] in ("device", "plan")] == [
        ("device", "Mobile", 3, 50.0), ("device", None, 2, 33.3), ("device", "Mobile ", 1, 16.7), ("plan", "Free", 5, 83.3), ("plan", "Pro", 1, 16.7)]


def test_exported_tables(spark, tmp_path):
    for name, table in zip(("app_users", "app_events"), frames(spark)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = io_jobs.export_metric_tables(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.position, r.table_name, r.rows) for r in out] == list(zip(range(1, 9), io_jobs.METRIC_TABLES, [4, 5, 17, 6, 6, 2, 3, 0]))
    folder = tmp_path / "out" / "07_monthly_trends"
    [file] = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert (folder / file).read_text().splitlines() == [
        "signup_month,month_label,signups,eligible_users,activated_users,activation_rate,converted_users,conversion_rate,activation_rate_change_pp",
        "2025-09-01,Sep 2025,2,2,1,0.5000,1,0.5000,", "2025-10-01,Oct 2025,1,1,1,1.0000,0,0.0000,50.0", "2026-02-01,Feb 2026,1,0,0,,0,,"]
    back = io_jobs.read_metrics_csv(spark, str(tmp_path), str(tmp_path / "again"))
    assert dict(back.dtypes)["signups"] == "int" and dict(back.dtypes)["activation_rate"] == "double"
    assert picked(back, "month_label", "signups", "activation_rate", "activation_rate_change_pp") == [("Sep 2025", 2, 0.5, None), ("Oct 2025", 1, 1.0, 50.0), ("Feb 2026", 1, None, None)]
