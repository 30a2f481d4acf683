"""Metric definitions shared by every job.

One frozen spec holds the column names, milestone events, day windows and
segment domains, so that each metric is defined in exactly one place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The eight event names the product emits, in funnel order.
EVENT_NAMES = (
    "signup",
    "onboarding_started",
    "onboarding_completed",
    "core_feature_used",
    "report_created",
    "invite_sent",
    "subscription_started",
    "subscription_cancelled",
)

# Allowed values of the account attributes; country has no fixed domain.
PLAN_VALUES = ("Free", "Pro")
DEVICE_VALUES = ("Desktop", "Mobile", "Tablet")
COMPANY_SIZE_VALUES = ("1-10", "11-50", "51-200", "201+")
CHANNEL_VALUES = ("Organic", "Paid Search", "Social", "Referral", "Email")

USER_ATTRIBUTES = ("country", "plan", "device", "company_size", "acquisition_channel")

# Human labels of the segment dimensions used in the segment tables.
SEGMENT_LABELS = {
    "acquisition_channel": "Acquisition channel",
    "device": "Device",
    "plan": "Signup plan",
    "company_size": "Company size",
}


@dataclass(frozen=True)
class FunnelSpec:
    """Column names, milestones and windows of the per-account model."""

    window_start: dt.date = dt.date(2025, 9, 1)
    window_end: dt.date = dt.date(2026, 2, 28)
    eligibility_days: int = 28
    milestone_days: int = 28
    activation_days: int = 7
    early_adoption_days: int = 7
    retention_lo: int = 22
    retention_hi: int = 28
    retention_weeks: int = 8
    inactive_events: tuple[str, ...] = ("subscription_cancelled",)
    event_names: tuple[str, ...] = EVENT_NAMES
    # milestone column suffix -> event name, in funnel order
    milestones: tuple[tuple[str, str], ...] = field(
        default=(
            ("onboarding_started", "onboarding_started"),
            ("onboarding_completed", "onboarding_completed"),
            ("core_feature_used", "core_feature_used"),
            ("subscription_started", "subscription_started"),
        )
    )
    domains: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("plan", PLAN_VALUES),
        ("device", DEVICE_VALUES),
        ("company_size", COMPANY_SIZE_VALUES),
        ("acquisition_channel", CHANNEL_VALUES),
    )


DEFAULT_SPEC = FunnelSpec()
