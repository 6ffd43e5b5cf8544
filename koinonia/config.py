"""Business constants and defaults shared by the loads and reports."""

from __future__ import annotations

import datetime as dt

# Source group type ids: cell group, training class, initiative.
CELL_GROUP_TYPE = 137505
TRAINING_TYPE = 147987
INITIATIVE_TYPE = 221572

# Congregations: key, code, label. Key 8 is reached only from service names.
CONGREGATIONS = [
    (1, "EN", "EN - English"),
    (2, "BM", "BM - Bahasa"),
    (3, "CN", "CN - Chinese"),
    (4, "MM", "MM - Myanmar"),
    (5, "NP", "NP - Nepali"),
    (6, "TM", "TM - Tamil"),
    (7, "FP", "FP - Filipino"),
    (8, "NXG", "NXG - Next Generation"),
]

# Codes that a group tag may start with, in rule order (keys 1-7).
TAG_CODES = ["EN", "BM", "CN", "MM", "NP", "TM", "FP"]

# Service-name rules in order: (key, word, code). A name matches when it
# contains the word or the code between spaces, ignoring case. The last rule
# has no spaced code: it matches either spelling anywhere in the name.
SERVICE_RULES = [
    (1, "english", " EN "),
    (2, "bahasa", " BM "),
    (3, "chinese", " CN "),
    (4, "myanmar", " MM "),
    (5, "nepali", " NP "),
    (6, "tamil", " TM "),
    (7, "filipino", " FP "),
    (8, "nextgen", "NXG"),
]

# Decision form ids.
OUTREACH_FORM = 112029
ONLINE_FORM = 117917

# Membership classes counted by the membership reports.
MEMBERSHIP_CLASSES = ["Church Member", "Cell Member", "Visitor"]

# A person is active when user_status is exactly this text.
ACTIVE_STATUS = "active"

# Staff roles, matched exactly.
STAFF_ROLES = [
    "Pastor",
    "Zone Pastor",
    "Elder",
    "Zone Leader | Pastor",
    "Zone Leader | Elder",
    "Pastor | Elder",
]

# Cell-group leader roles, matched exactly.
LEADER_ROLES = ["Cell Group Leader", "Assistant Cell Group Leader"]

# Check-in kinds split out by the weekly report.
CHECKIN_KINDS = ["Regular", "Guest", "Volunteer"]

# Age bands: (exclusive upper bound in completed years, label); the last has none.
AGE_BANDS = [
    (13, "12 and below"),
    (18, "13 - 17"),
    (24, "18 - 23"),
    (36, "24 - 35"),
    (51, "36 - 50"),
    (66, "51 - 65"),
    (None, "66 and above"),
]

# The age bands as the source system's load wrote them: ages 51-65 fall in the
# last band. Kept for parity checks against old dashboards.
AGE_BANDS_AS_WRITTEN = [
    (13, "12 and below"),
    (18, "13 - 17"),
    (24, "18 - 23"),
    (36, "24 - 35"),
    (51, "36 - 50"),
    (None, "66 and above"),
]

# Baptized texts that mean "not baptized" (NULL always does).
NOT_BAPTIZED_TEXTS = ("", " ")

# Serving tiers by shifts in the month.
TIER_HIGH = "High (4+/month) - burnout risk"
TIER_MODERATE = "Moderate (1-3/month) - consistent"
TIER_LOW = "Low (0/month) - capacity available"

# Group status text that archives a group, and the one that marks it new.
ARCHIVED_STATUS = "ARCHIEVED"
ARCHIVED_STATUSES = (ARCHIVED_STATUS,)
NEW_STATUS = "NEW"

# Calendar range of the date dimension.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Default report date; every report takes it as a parameter.
DEFAULT_AS_OF = dt.date(2026, 7, 15)

# Time zone for turning check-in instants into dates.
DEFAULT_ZONE = "UTC"


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
