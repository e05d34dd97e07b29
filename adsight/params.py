"""Report parameters shared by every job: the report date, the look-back and the console link."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Address of the ads console that every account link opens.
CONSOLE_BASE = "https://adsmanager.facebook.com/adsmanager/manage/ads"

# Query parameters appended after "?act=<account>&business_id=<manager>", already URL-encoded:
# the console columns to show, the attribution window, the delivery states to filter on,
# breakdown regrouping and the navigation source.
CONSOLE_SUFFIX = "&columns=name%2Cadgroup_id%2Cdelivery%2Crecommendations_guidance%2Ccampaign_name%2Cbid%2Cbudget%2Clast_significant_edit%2Cattribution_setting%2Cresults%2Creach%2Cimpressions%2Ccost_per_result%2Cquality_score_organic%2Cquality_score_ectr%2Cquality_score_ecvr%2Cspend%2Cend_time%2Cschedule&attribution_windows=default&filter_set=ADGROUP_DELIVERY_INFO-STRING_SET%1EIN%1E[%22active%22%2C%22archived%22%2C%22completed%22%2C%22inactive%22%2C%22limited%22%2C%22not_delivering%22%2C%22not_published%22%2C%22pending_review%22%2C%22permanently_deleted%22%2C%22recently_completed%22%2C%22recently_rejected%22%2C%22rejected%22%2C%22scheduled%22]&breakdown_regrouping=true&nav_source=no_referrer"

DEFAULT_LOOKBACK_DAYS = 90

# Lifetime of a stored detail snapshot, in seconds (about ten hours).
DEFAULT_SNAPSHOT_TTL_SECONDS = 36400


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one dashboard run.

    ``as_of`` is the report date; ads created on or after ``as_of - days`` are in scope, with no
    upper bound. ``None`` means the newest ``created_date`` in the ads table, i.e. the extract's
    own "today", which keeps a replay of an old extract meaningful. ``ad_id`` and ``account_id``
    are the two lookup inputs; the empty string matches no id, exactly as an empty search box.
    """

    as_of: dt.date | None = None
    days: int = DEFAULT_LOOKBACK_DAYS
    ad_id: str = ""
    account_id: str = ""
    link_base: str = CONSOLE_BASE
    link_suffix: str = CONSOLE_SUFFIX

    def with_as_of(self, as_of: dt.date) -> ReportParams:
        return replace(self, as_of=as_of)

    @property
    def cutoff(self) -> dt.date:
        if self.as_of is None:
            raise ValueError("as_of is not resolved yet")
        return self.as_of - dt.timedelta(days=self.days)


def to_date(value: dt.date | dt.datetime | str | None) -> dt.date | None:
    if value is None or (isinstance(value, dt.date) and not isinstance(value, dt.datetime)):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))
