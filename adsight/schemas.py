"""Declared schemas of the nine warehouse inputs and of the report outputs.

Every column is nullable and no key is declared unique. External ids (ads, accounts, campaigns,
ad sets, creatives) are text; surrogate ids of the application tables are ``bigint``. Timestamps
carry no zone and are read as ``timestamp_ntz`` so that truncating them to a day never depends on
the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse input: its declared schema and the columns a report cannot do without."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ADS = TableSpec(
    "ads",
    _struct(
        ("ad_id", S), ("ad_account_id", S), ("campaign_id", S), ("adset_id", S), ("name", S),
        ("status", S), ("effective_status", S), ("adcreative_id", S), ("preview_shareable_link", S),
        ("ad_review_feedback", S), ("created_date", D), ("edited_at", TS), ("updated_at", TS),
    ),
    ("ad_account_id", "campaign_id", "adset_id", "ad_id", "status", "effective_status",
     "adcreative_id", "preview_shareable_link", "ad_review_feedback", "created_date", "updated_at"),
)

APP_ADS = TableSpec(
    "app_ads",
    _struct(
        ("id", L), ("ad_id", S), ("ad_name", S), ("adset_id", S), ("status", S), ("created_at", TS),
        ("updated_at", TS), ("preview_shareable_link", S), ("effective_status", S),
    ),
    ("id", "ad_id"),
)

CREATIVE_DETAILS = TableSpec(
    "creative_details",
    _struct(
        ("adcreative_id", S), ("ad_account_id", S), ("name", S), ("title", S), ("message", S),
        ("status", S), ("object_type", S), ("call_to_action_type", S), ("image_url", S),
        ("object_story_spec", S), ("degrees_of_freedom_spec", S), ("thumbnail_id", S),
        ("thumbnail_url", S), ("video_id", S), ("updated_at", TS), ("asset_feed_spec", S),
    ),
    ("adcreative_id",),
)

APP_CREATIVES = TableSpec(
    "app_creatives",
    _struct(
        ("id", L), ("ad_id", L), ("creative_id", S), ("creative_name", S), ("page_id", S),
        ("picture", S), ("message", S), ("created_at", TS), ("updated_at", TS), ("video_id", S),
        ("video_url", S), ("headline", S), ("image_hash", S), ("thumbnail", S),
        ("app_creative_id", L), ("object_story_id", S), ("instagram_user_id", S),
        ("instagram_media_id", S), ("product_set_id", S),
    ),
    ("ad_id", "picture"),
)

REVIEWS = TableSpec(
    "reviews",
    _struct(
        ("id", L), ("object_id", S), ("level", S), ("error_code", S), ("error_summary", S),
        ("error_message", S), ("created_at", TS), ("updated_at", TS), ("received_at", TS),
        ("field", S), ("status", S),
    ),
    ("object_id", "level"),
)

CAMPAIGNS = TableSpec(
    "campaigns",
    _struct(
        ("campaign_id", S), ("name", S), ("status", S), ("effective_status", S), ("objective", S),
        ("special_ad_categories", S), ("special_ad_category", S), ("buying_type", S),
        ("created_date", D), ("edited_at", TS), ("updated_at", TS),
    ),
    ("campaign_id", "objective"),
)

ACCOUNTS = TableSpec(
    "accounts",
    _struct(("ad_account_id", S), ("app_business_manager_id", L)),
    ("ad_account_id", "app_business_manager_id"),
)

MANAGERS = TableSpec(
    "managers",
    _struct(("id", L), ("business_manager_id", S), ("app_business_id", L)),
    ("id", "business_manager_id", "app_business_id"),
)

PROFILES = TableSpec(
    "profiles",
    _struct(("id", L), ("name", S), ("brand_name", S), ("business_user_ids", S)),
    ("id", "business_user_ids"),
)

# Input order used by every per-table report.
INPUTS: tuple[TableSpec, ...] = (
    ADS, APP_ADS, CREATIVE_DETAILS, APP_CREATIVES, REVIEWS, CAMPAIGNS, ACCOUNTS, MANAGERS, PROFILES,
)
INPUT_NAMES: tuple[str, ...] = tuple(spec.name for spec in INPUTS)
# Two of them may come once more, as an earlier extract landed them.
EARLIER_INPUTS: tuple[TableSpec, ...] = (replace(ADS, name="ads_earlier"), replace(ACCOUNTS, name="accounts_earlier"))
SPECS: dict[str, TableSpec] = {spec.name: spec for spec in INPUTS + EARLIER_INPUTS}

# The fourteen columns of the ad detail, in order.
DETAIL_COLUMNS: tuple[str, ...] = (
    "buid", "bid", "fad_ad_account_id", "fad_campaign_id", "fad_adset_id", "fad_ad_id",
    "fc_picture", "fad_preview_shareable_link", "fad_status", "fad_effective_status",
    "fad_ad_review_feedback", "fcd_objective", "business_manager_id", "fad_updated_at",
)

FEEDBACK_COLUMNS: tuple[str, ...] = DETAIL_COLUMNS + ("Error", "message")

# The linked report drops the campaign and ad set ids and moves Error and message forward.
REPORT_COLUMNS: tuple[str, ...] = (
    "buid", "bid", "fad_ad_account_id", "fad_ad_id", "fc_picture", "fad_preview_shareable_link",
    "fad_status", "fad_effective_status", "fad_ad_review_feedback", "fcd_objective", "Error",
    "message", "business_manager_id", "fad_updated_at", "ad_acc_link",
)

DETAIL_SCHEMA = _struct(
    ("buid", S), ("bid", L), ("fad_ad_account_id", S), ("fad_campaign_id", S), ("fad_adset_id", S),
    ("fad_ad_id", S), ("fc_picture", S), ("fad_preview_shareable_link", S), ("fad_status", S),
    ("fad_effective_status", S), ("fad_ad_review_feedback", S), ("fcd_objective", S),
    ("business_manager_id", S), ("fad_updated_at", D),
)
