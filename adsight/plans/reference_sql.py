"""Reference SQL of the reports, written for DuckDB over the nine inputs registered as views.

These state, as plain joins and aggregates over fully materialised rows, what the Spark plans
compute with deferred fan-out and pre-aggregation; the tests compare the two. The look-back ends
at the newest ``created_date`` of ``ads``, the jobs' default ``as_of``.
"""

from __future__ import annotations

from adsight.params import CONSOLE_BASE, CONSOLE_SUFFIX

# White space stripped from labels and messages, as code points (see adsight.functions.feedback).
_WS = " || ".join(
    f"chr({cp})"
    for cp in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
               8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
)


def parse_feedback_sql(relation: str, column: str) -> str:
    """SELECT over ``relation`` adding "Error" and message parsed from ``column``.

    The last ``global`` key of a strictly valid JSON object is read; only a string holding ``=``
    is split.
    """
    return f"""
SELECT * EXCLUDE (global_json, labelled_text),
       regexp_replace(trim(split_part(labelled_text, '=', 1), {_WS}), '[0-9()\\[\\]{{}}.]', '', 'g') AS "Error",
       trim(substr(labelled_text, length(split_part(labelled_text, '=', 1)) + 2), {_WS}) AS message
FROM (
  SELECT *, CASE WHEN json_type(global_json) = 'VARCHAR' AND contains(json_extract_string(global_json, '$'), '=')
                 THEN json_extract_string(global_json, '$') END AS labelled_text
  FROM (
    SELECT *, CASE WHEN json_valid({column}) AND json_type({column}) = 'OBJECT'
                   THEN list_filter(list_zip(json_keys({column}), json_extract({column}, '$.*')),
                                    lambda kv: kv[1] = 'global')[-1][2] END AS global_json
    FROM {relation}
  ) with_global
) with_text
"""


def normalize_sql(column: str) -> str:
    return f"CASE WHEN contains({column}, '_') THEN split_part({column}, '_', 2) ELSE {column} END"


# Common table expressions shared by every report query.
SCOPE = f"""
WITH cutoff AS (
  SELECT max(created_date) - 90 AS day FROM ads
),
owner_profiles AS (
  SELECT id, name, brand_name, 'owner' AS role, json_extract_string(first_user, '$.business_user_id') AS buid
  FROM (
    SELECT *, CASE WHEN json_valid(business_user_ids) AND json_type(business_user_ids) = 'ARRAY'
                   THEN json_extract(business_user_ids, '$[0]') END AS first_user
    FROM profiles
  ) p
  WHERE json_type(first_user) = 'OBJECT'
    AND json_type(first_user, '$.role') = 'VARCHAR'
    AND json_extract_string(first_user, '$.role') = 'owner'
),
ownership AS (
  SELECT a.ad_account_id, a.app_business_manager_id, m.business_manager_id, o.id AS bid, o.buid
  FROM accounts a
  LEFT JOIN managers m ON m.id = a.app_business_manager_id
  LEFT JOIN owner_profiles o ON o.id = m.app_business_id
),
in_scope AS (
  SELECT * FROM ads
  WHERE created_date >= (SELECT day FROM cutoff)
    AND ad_account_id IN (SELECT ad_account_id FROM accounts)
),
detail AS (
  SELECT ow.buid, ow.bid, s.ad_account_id AS fad_ad_account_id, s.campaign_id AS fad_campaign_id,
         s.adset_id AS fad_adset_id, s.ad_id AS fad_ad_id, pic.picture AS fc_picture,
         s.preview_shareable_link AS fad_preview_shareable_link, s.status AS fad_status,
         s.effective_status AS fad_effective_status, s.ad_review_feedback AS fad_ad_review_feedback,
         camp.objective AS fcd_objective, ow.business_manager_id, CAST(s.updated_at AS DATE) AS fad_updated_at
  FROM in_scope s
  LEFT JOIN creative_details cd ON cd.adcreative_id = s.adcreative_id
  LEFT JOIN app_ads aa ON aa.ad_id = s.ad_id
  LEFT JOIN app_creatives pic ON pic.ad_id = aa.id
  LEFT JOIN (SELECT object_id FROM reviews WHERE level = 'AD') rv ON rv.object_id = s.ad_id
  LEFT JOIN campaigns camp ON camp.campaign_id = s.campaign_id
  LEFT JOIN ownership ow ON ow.ad_account_id = s.ad_account_id
),
feedback AS ({parse_feedback_sql("detail", "fad_ad_review_feedback")}),
linked AS (
  SELECT buid, bid, {normalize_sql("fad_ad_account_id")} AS fad_ad_account_id, fad_ad_id, fc_picture,
         fad_preview_shareable_link, fad_status, fad_effective_status, fad_ad_review_feedback, fcd_objective,
         "Error", message, business_manager_id, fad_updated_at,
         '{CONSOLE_BASE}?act=' || {normalize_sql("fad_ad_account_id")} || '&business_id='
           || coalesce(business_manager_id, 'None') || '{CONSOLE_SUFFIX}' AS ad_acc_link,
         fad_campaign_id
  FROM feedback
)
"""

REPORT_COLUMNS = (
    'buid, bid, fad_ad_account_id, fad_ad_id, fc_picture, fad_preview_shareable_link, fad_status, '
    'fad_effective_status, fad_ad_review_feedback, fcd_objective, "Error", message, business_manager_id, '
    'fad_updated_at, ad_acc_link'
)

AD_DETAIL = SCOPE + "SELECT * FROM detail"

AD_FEEDBACK = SCOPE + "SELECT * FROM feedback"

REVIEW_REPORT = SCOPE + f"SELECT {REPORT_COLUMNS} FROM linked"

ERROR_ROWS = SCOPE + f'SELECT {REPORT_COLUMNS} FROM linked WHERE "Error" IS NOT NULL'

LOOKUP_AD_EMPTY = SCOPE + "SELECT * FROM detail WHERE fad_ad_id = ''"

LOOKUP_ACCOUNT_EMPTY = SCOPE + "SELECT * FROM detail WHERE fad_ad_account_id = ''"

ERRORS_BY_OWNER_ACCOUNT_LABEL = SCOPE + """
SELECT buid, fad_ad_account_id, "Error", count(*) AS "ErrorCount" FROM linked
WHERE buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
GROUP BY ALL ORDER BY buid, fad_ad_account_id, "Error"
"""

ERRORS_BY_DAY = SCOPE + """
SELECT fad_updated_at, buid, fad_ad_account_id, "Error", count(*) AS "ErrorCount" FROM linked
WHERE fad_updated_at IS NOT NULL AND buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
GROUP BY ALL ORDER BY fad_updated_at, buid, fad_ad_account_id, "Error"
"""

ERRORS_BY_OWNER_ACCOUNT = SCOPE + """
SELECT buid, fad_ad_account_id, count(*) AS "ErrorCount" FROM linked
WHERE buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
GROUP BY ALL ORDER BY buid, fad_ad_account_id
"""

ERRORS_BY_OWNER = SCOPE + """
SELECT buid, count(*) AS "ErrorCount" FROM linked
WHERE buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
GROUP BY ALL ORDER BY buid
"""

ERROR_COUNTS_ALL_GRAINS = SCOPE + """,
labelled AS (
  SELECT * FROM linked WHERE buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
)
SELECT 'owner_account_label' AS grain, CAST(NULL AS DATE) AS fad_updated_at, buid, fad_ad_account_id, "Error",
       count(*) AS "ErrorCount" FROM labelled GROUP BY buid, fad_ad_account_id, "Error"
UNION ALL
SELECT 'day_owner_account_label', fad_updated_at, buid, fad_ad_account_id, "Error", count(*)
FROM labelled WHERE fad_updated_at IS NOT NULL GROUP BY fad_updated_at, buid, fad_ad_account_id, "Error"
UNION ALL
SELECT 'owner_account', NULL, buid, fad_ad_account_id, NULL, count(*) FROM labelled GROUP BY buid, fad_ad_account_id
UNION ALL
SELECT 'owner', NULL, buid, NULL, NULL, count(*) FROM labelled GROUP BY buid
"""

ACCOUNT_ERROR_LINKS = SCOPE + """
SELECT buid, fad_ad_account_id, ad_acc_link, count(*) AS "ErrorCount" FROM linked
WHERE buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
GROUP BY ALL
"""

ACCOUNT_LINKS = SCOPE + """
SELECT DISTINCT fad_ad_account_id, business_manager_id, ad_acc_link FROM linked
"""

DISTINCT_ERROR_ADS_BY_OWNER = SCOPE + """
SELECT buid, count(DISTINCT fad_ad_id) AS ads, count(*) AS error_rows FROM linked
WHERE buid IS NOT NULL AND "Error" IS NOT NULL GROUP BY buid
"""

TOP_ERROR_LABELS_BY_OWNER = SCOPE + """,
per_label AS (
  SELECT buid, "Error", count(*) AS "ErrorCount" FROM linked
  WHERE buid IS NOT NULL AND "Error" IS NOT NULL GROUP BY ALL
)
SELECT buid, CAST(label_rank AS INTEGER) AS label_rank, "Error", "ErrorCount" FROM (
  SELECT *, row_number() OVER (PARTITION BY buid ORDER BY "ErrorCount" DESC, "Error" ASC) AS label_rank FROM per_label
) ranked WHERE label_rank <= 3
"""

ROLLING_ERRORS_BY_OWNER = SCOPE + """,
daily AS (
  SELECT buid, fad_updated_at, count(*) AS errors FROM linked
  WHERE fad_updated_at IS NOT NULL AND buid IS NOT NULL AND fad_ad_account_id IS NOT NULL AND "Error" IS NOT NULL
  GROUP BY ALL
)
SELECT d.buid, d.fad_updated_at, d.errors, sum(p.errors) AS errors_7d
FROM daily d JOIN daily p ON p.buid = d.buid AND p.fad_updated_at BETWEEN d.fad_updated_at - 6 AND d.fad_updated_at
GROUP BY d.buid, d.fad_updated_at, d.errors
"""

WEEKLY_ERRORS_BY_OWNER = SCOPE + """
SELECT buid, CAST(date_trunc('week', fad_updated_at) AS DATE) AS week, count(*) AS error_rows,
       count(DISTINCT fad_ad_id) AS ads
FROM linked WHERE "Error" IS NOT NULL AND buid IS NOT NULL AND fad_updated_at IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_LABEL = SCOPE + """
SELECT "Error", count(*) AS "ErrorCount", count(DISTINCT fad_ad_id) AS ads FROM linked
WHERE "Error" IS NOT NULL GROUP BY "Error"
"""

ERRORS_BY_OBJECTIVE = SCOPE + """
SELECT fcd_objective, "Error", count(*) AS "ErrorCount" FROM linked WHERE "Error" IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_CAMPAIGN = SCOPE + """
SELECT fad_campaign_id, fcd_objective, "Error", count(*) AS "ErrorCount" FROM linked
WHERE "Error" IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_OBJECTIVE_CONFLICTS = SCOPE + """,
versions AS (SELECT DISTINCT campaign_id, objective FROM campaigns),
conflicting AS (SELECT campaign_id FROM versions GROUP BY campaign_id HAVING count(*) > 1)
SELECT v.campaign_id, v.objective, count(l.fad_ad_id) AS error_rows
FROM versions v
LEFT JOIN linked l ON l.fad_campaign_id = v.campaign_id AND l.fcd_objective IS NOT DISTINCT FROM v.objective
                  AND l."Error" IS NOT NULL
WHERE v.campaign_id IN (SELECT campaign_id FROM conflicting)
GROUP BY v.campaign_id, v.objective
"""

ERRORS_BY_EFFECTIVE_STATUS = SCOPE + """
SELECT fad_effective_status, "Error", count(*) AS "ErrorCount" FROM linked WHERE "Error" IS NOT NULL GROUP BY ALL
"""

FIRST_ERROR_DAY = SCOPE + """
SELECT fad_ad_account_id, "Error", min(fad_updated_at) AS first_day, max(fad_updated_at) AS last_day, count(*) AS rows
FROM linked WHERE "Error" IS NOT NULL AND fad_updated_at IS NOT NULL GROUP BY fad_ad_account_id, "Error"
"""

LABEL_MESSAGES = SCOPE + """
SELECT "Error", message, count(*) AS rows, count(DISTINCT fad_ad_id) AS ads FROM linked
WHERE "Error" IS NOT NULL GROUP BY "Error", message
"""

ERROR_RATE_BY_ACCOUNT = SCOPE + """
SELECT fad_ad_account_id, count(*) AS detail_rows, count("Error") AS error_rows,
       CAST(count("Error") AS DOUBLE) / count(*) AS error_share
FROM linked GROUP BY fad_ad_account_id
"""

ADS_WITHOUT_PICTURES = SCOPE + """
SELECT fad_ad_id FROM detail GROUP BY fad_ad_id HAVING count(fc_picture) = 0
"""

DETAIL_FANOUT_BY_AD = SCOPE + """
SELECT d.fad_ad_id, d.detail_rows, v.versions
FROM (SELECT fad_ad_id, count(*) AS detail_rows FROM detail GROUP BY fad_ad_id) d
JOIN (SELECT ad_id, count(*) AS versions FROM in_scope GROUP BY ad_id) v ON v.ad_id = d.fad_ad_id
"""

OWNER_PORTFOLIO = SCOPE + """
SELECT buid, count(DISTINCT fad_ad_account_id) AS accounts, count(DISTINCT fad_ad_id) AS ads, count(*) AS detail_rows
FROM detail WHERE buid IS NOT NULL GROUP BY buid
"""

REVIEWED_ADS_WITHOUT_LABEL = SCOPE + """
SELECT f.fad_ad_id, r.reviews
FROM (SELECT fad_ad_id FROM feedback GROUP BY fad_ad_id HAVING count("Error") = 0) f
JOIN (SELECT object_id, count(*) AS reviews FROM reviews WHERE level = 'AD' GROUP BY object_id) r
  ON r.object_id = f.fad_ad_id
"""

RECENT_ADS = SCOPE + "SELECT * FROM ads WHERE created_date >= (SELECT day FROM cutoff)"

MANAGED_ACCOUNT_IDS = "SELECT DISTINCT ad_account_id FROM accounts WHERE ad_account_id IS NOT NULL"

MANAGED_ADS = "SELECT * FROM ads WHERE ad_account_id IN (SELECT ad_account_id FROM accounts)"

UNMANAGED_ADS = """
SELECT ad_account_id, count(*) AS rows, count(DISTINCT ad_id) AS ads FROM ads
WHERE ad_account_id IS NOT NULL AND ad_account_id NOT IN (SELECT ad_account_id FROM accounts WHERE ad_account_id IS NOT NULL)
GROUP BY ad_account_id
"""

BUSINESS_OWNERS = SCOPE + "SELECT * FROM owner_profiles"

ACCOUNT_OWNERSHIP = SCOPE + "SELECT DISTINCT * FROM ownership"

ACCOUNT_OWNER_COUNTS = SCOPE + """
SELECT ad_account_id, count(DISTINCT buid) AS owners, count(DISTINCT m_id) AS managers
FROM (
  SELECT a.ad_account_id, m.id AS m_id, o.buid
  FROM accounts a
  LEFT JOIN managers m ON m.id = a.app_business_manager_id
  LEFT JOIN owner_profiles o ON o.id = m.app_business_id
) t GROUP BY ad_account_id
"""

ADS_WITH_CREATIVES = """
SELECT s.ad_id, s.adcreative_id, cd.adcreative_id AS facd_adcreative_id, aa.id AS fa_id, pic.picture AS fc_picture
FROM ads s
LEFT JOIN creative_details cd ON cd.adcreative_id = s.adcreative_id
LEFT JOIN app_ads aa ON aa.ad_id = s.ad_id
LEFT JOIN app_creatives pic ON pic.ad_id = aa.id
"""

ADS_WITH_REVIEWS = """
SELECT s.ad_id, r.id AS far_id, r.error_code AS far_error_code, r.error_summary AS far_error_summary,
       r.error_message AS far_error_message, r.status AS far_status, r.received_at AS far_received_at
FROM ads s LEFT JOIN (SELECT * FROM reviews WHERE level = 'AD') r ON r.object_id = s.ad_id
"""

ADS_WITH_CAMPAIGNS = """
SELECT s.ad_id, s.campaign_id, c.objective AS fcd_objective
FROM ads s LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id
"""

ADS_WITH_OWNERS = SCOPE + """
SELECT s.ad_id, s.ad_account_id, ow.app_business_manager_id, ow.business_manager_id, ow.bid, ow.buid
FROM ads s LEFT JOIN ownership ow ON ow.ad_account_id = s.ad_account_id
"""

NORMALIZED_ACCOUNTS = """
SELECT raw_account_id, CASE WHEN contains(raw_account_id, '_') THEN split_part(raw_account_id, '_', 2)
                            ELSE raw_account_id END AS ad_account_id
FROM (SELECT ad_account_id AS raw_account_id FROM ads UNION SELECT ad_account_id FROM accounts) ids
WHERE raw_account_id IS NOT NULL
"""

REVIEW_ERROR_CODES = """
SELECT error_code, error_summary, count(*) AS reviews, count(DISTINCT object_id) AS ads
FROM reviews WHERE level = 'AD' GROUP BY error_code, error_summary
"""

ORPHAN_REFERENCES = """
SELECT 'ads_campaign' AS check_name, count(*) AS rows FROM ads
  WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
UNION ALL SELECT 'ads_creative', count(*) FROM ads
  WHERE adcreative_id IS NOT NULL AND adcreative_id NOT IN (SELECT adcreative_id FROM creative_details WHERE adcreative_id IS NOT NULL)
UNION ALL SELECT 'ads_app_ad', count(*) FROM ads
  WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM app_ads WHERE ad_id IS NOT NULL)
UNION ALL SELECT 'app_ads_ad', count(*) FROM app_ads
  WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL)
UNION ALL SELECT 'app_creatives_app_ad', count(*) FROM app_creatives
  WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT id FROM app_ads WHERE id IS NOT NULL)
UNION ALL SELECT 'ads_account', count(*) FROM ads
  WHERE ad_account_id IS NOT NULL AND ad_account_id NOT IN (SELECT ad_account_id FROM accounts WHERE ad_account_id IS NOT NULL)
UNION ALL SELECT 'accounts_manager', count(*) FROM accounts
  WHERE app_business_manager_id IS NOT NULL AND app_business_manager_id NOT IN (SELECT id FROM managers WHERE id IS NOT NULL)
UNION ALL SELECT 'managers_profile', count(*) FROM managers
  WHERE app_business_id IS NOT NULL AND app_business_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
UNION ALL SELECT 'reviews_ad', count(*) FROM reviews
  WHERE level = 'AD' AND object_id IS NOT NULL AND object_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL)
"""

DUPLICATE_ROWS = """
SELECT 'ads' AS table_name, (SELECT count(*) FROM ads) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM ads)) AS distinct_rows
UNION ALL SELECT 'app_ads', (SELECT count(*) FROM app_ads), (SELECT count(*) FROM (SELECT DISTINCT * FROM app_ads))
UNION ALL SELECT 'creative_details', (SELECT count(*) FROM creative_details), (SELECT count(*) FROM (SELECT DISTINCT * FROM creative_details))
UNION ALL SELECT 'app_creatives', (SELECT count(*) FROM app_creatives), (SELECT count(*) FROM (SELECT DISTINCT * FROM app_creatives))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns))
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts))
UNION ALL SELECT 'managers', (SELECT count(*) FROM managers), (SELECT count(*) FROM (SELECT DISTINCT * FROM managers))
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles))
"""

LOAD_INPUTS = """
SELECT 'ads' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM ads
UNION ALL SELECT 'app_ads', count(*), CAST([] AS VARCHAR[]) FROM app_ads
UNION ALL SELECT 'creative_details', count(*), CAST([] AS VARCHAR[]) FROM creative_details
UNION ALL SELECT 'app_creatives', count(*), CAST([] AS VARCHAR[]) FROM app_creatives
UNION ALL SELECT 'reviews', count(*), CAST([] AS VARCHAR[]) FROM reviews
UNION ALL SELECT 'campaigns', count(*), CAST([] AS VARCHAR[]) FROM campaigns
UNION ALL SELECT 'accounts', count(*), CAST([] AS VARCHAR[]) FROM accounts
UNION ALL SELECT 'managers', count(*), CAST([] AS VARCHAR[]) FROM managers
UNION ALL SELECT 'profiles', count(*), CAST([] AS VARCHAR[]) FROM profiles
"""

FEEDBACK_LABELS = f"""
SELECT ad_id, ad_review_feedback, "Error", message
FROM ({parse_feedback_sql("ads", "ad_review_feedback")}) parsed
"""

CREATIVE_ERROR_REUSE = f"""
SELECT adcreative_id, count(DISTINCT ad_id) AS ads, count(DISTINCT CASE WHEN "Error" IS NOT NULL THEN ad_id END) AS labelled_ads
FROM ({parse_feedback_sql("ads", "ad_review_feedback")}) parsed
WHERE adcreative_id IS NOT NULL GROUP BY adcreative_id
"""

FEEDBACK_OUTCOMES_BY_ACCOUNT = f"""
SELECT ad_account_id,
       count(*) FILTER (WHERE ad_review_feedback IS NULL OR ad_review_feedback = '') AS no_feedback,
       count(*) FILTER (WHERE ad_review_feedback IS NOT NULL AND ad_review_feedback <> '' AND "Error" IS NULL) AS unparsed,
       count(*) FILTER (WHERE "Error" IS NOT NULL) AS labelled
FROM ({parse_feedback_sql("ads", "ad_review_feedback")}) parsed GROUP BY ad_account_id
"""

UNLABELLED_FEEDBACK = f"""
SELECT ad_id, ad_account_id, ad_review_feedback
FROM ({parse_feedback_sql("ads", "ad_review_feedback")}) parsed
WHERE ad_review_feedback IS NOT NULL AND "Error" IS NULL
"""

STATUS_TRANSITIONS = """
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ad_id) AS ads FROM (
  SELECT ad_id, effective_status AS to_status,
         lag(effective_status) OVER (PARTITION BY ad_id ORDER BY updated_at, effective_status) AS from_status
  FROM (SELECT DISTINCT ad_id, updated_at, effective_status FROM ads
        WHERE updated_at IS NOT NULL AND effective_status IS NOT NULL) v
) t WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY from_status, to_status
"""

OWNER_PARSE_OUTCOMES = """
SELECT outcome, count(*) AS profiles FROM (
  SELECT CASE
    WHEN business_user_ids IS NULL THEN 'null'
    WHEN NOT json_valid(business_user_ids) THEN 'invalid'
    WHEN json_type(business_user_ids) <> 'ARRAY' THEN 'not_array'
    WHEN json_array_length(business_user_ids) = 0 THEN 'empty'
    WHEN json_type(business_user_ids, '$[0]') = 'OBJECT' AND json_type(business_user_ids, '$[0].role') = 'VARCHAR'
         AND json_extract_string(business_user_ids, '$[0].role') = 'owner' THEN 'owner_first'
    ELSE 'other' END AS outcome
  FROM profiles
) t GROUP BY outcome
"""


_LABELLED_ADS = f"""({parse_feedback_sql("ads", "ad_review_feedback")})"""

ERROR_WORKLIST = SCOPE + f"""
SELECT DISTINCT ow.buid, {normalize_sql("s.ad_account_id")} AS fad_ad_account_id, s.ad_id AS fad_ad_id,
       s.preview_shareable_link AS fad_preview_shareable_link, s.status AS fad_status, s.effective_status AS fad_effective_status,
       s."Error", s.message, CAST(s.updated_at AS DATE) AS fad_updated_at
FROM {_LABELLED_ADS} s JOIN ownership ow ON ow.ad_account_id = s.ad_account_id
WHERE s.created_date >= (SELECT day FROM cutoff) AND s."Error" IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ads o WHERE o.ad_id = s.ad_id AND coalesce(o.updated_at, '-infinity') > coalesce(s.updated_at, '-infinity'))
"""

ERROR_EPISODES = f"""
WITH moments AS (
  SELECT *, row_number() OVER by_ad AS place, lead(updated_at) OVER by_ad AS next_at
  FROM (SELECT DISTINCT ad_id, updated_at FROM ads WHERE updated_at IS NOT NULL) m
  WINDOW by_ad AS (PARTITION BY ad_id ORDER BY updated_at)
),
labels AS (SELECT DISTINCT ad_id, updated_at, "Error" FROM {_LABELLED_ADS} l WHERE "Error" IS NOT NULL),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY ad_id, "Error" ORDER BY place) AS run FROM labels JOIN moments USING (ad_id, updated_at)
)
SELECT ad_id, "Error", min(updated_at) AS started_at, arg_max(struct_pack(t := next_at), place).t AS ended_at FROM runs GROUP BY ad_id, "Error", run
"""


def _extract_sql(ads: str, accounts: str, day: str) -> str:
    """Rows of an extract in its report, with "current" telling whether no other row of the ad is newer."""
    return f"""
SELECT * FROM (
  SELECT *, coalesce(updated_at, '-infinity') = max(coalesce(updated_at, '-infinity')) OVER (PARTITION BY ad_id) AS current
  FROM ({parse_feedback_sql(ads, "ad_review_feedback")}) parsed
) r WHERE created_date >= ({day}) - 90 AND ad_account_id IN (SELECT ad_account_id FROM {accounts})
"""


EXTRACTS = f"""
WITH later AS ({_extract_sql("ads", "accounts", "SELECT max(created_date) FROM ads")}),
earlier AS ({_extract_sql("ads_earlier", "accounts_earlier", "SELECT greatest(max(created_date), max(updated_at), max(edited_at))::DATE FROM ads_earlier")})
"""

LABEL_CATALOGUE_DRIFT = EXTRACTS + """
SELECT "Error", 'appeared' AS change, count(DISTINCT ad_id) AS ads FROM later
WHERE "Error" NOT IN (SELECT "Error" FROM earlier WHERE "Error" IS NOT NULL) GROUP BY "Error"
UNION ALL
SELECT "Error", 'vanished', count(DISTINCT ad_id) FROM earlier
WHERE "Error" NOT IN (SELECT "Error" FROM later WHERE "Error" IS NOT NULL) GROUP BY "Error"
"""

ERROR_CHANGES = EXTRACTS + """,
now AS (SELECT DISTINCT ad_id, "Error" FROM later WHERE current AND "Error" IS NOT NULL),
before AS (SELECT DISTINCT ad_id, "Error" FROM earlier WHERE current AND "Error" IS NOT NULL)
SELECT *, 'new' AS change FROM (FROM now EXCEPT FROM before) gained
UNION ALL
SELECT *, CASE WHEN ad_id IN (SELECT ad_id FROM later WHERE current) THEN 'cleared' ELSE 'gone' END FROM (FROM before EXCEPT FROM now) lost
"""

OWNER_REPORT_EXPORT = SCOPE + f"SELECT {REPORT_COLUMNS} FROM linked WHERE buid IS NOT NULL"

# Rows that share a review id are repeated deliveries of one review, identical in every column.
DISTINCT_REVIEWS = "SELECT DISTINCT * FROM reviews"

REPORT_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({query}) q) AS rows"
    for name, query in (
        ("ad_detail", AD_DETAIL),
        ("lookup_ad", LOOKUP_AD_EMPTY),
        ("lookup_account", LOOKUP_ACCOUNT_EMPTY),
        ("ad_feedback", AD_FEEDBACK),
        ("review_report", REVIEW_REPORT),
        ("errors_by_owner_account_label", ERRORS_BY_OWNER_ACCOUNT_LABEL),
        ("errors_by_day", ERRORS_BY_DAY),
        ("errors_by_owner_account", ERRORS_BY_OWNER_ACCOUNT),
        ("errors_by_owner", ERRORS_BY_OWNER),
    )
)


def _prefixed(alias: str, prefix: str, columns: list[str]) -> str:
    return ", ".join(f"{alias}.{c} AS {prefix}_{c}" for c in columns)


def _ad_wide() -> str:
    from adsight.schemas import ADS, APP_ADS, APP_CREATIVES, CAMPAIGNS, CREATIVE_DETAILS, REVIEWS

    campaign_columns = [c for c in CAMPAIGNS.columns if c != "campaign_id"]
    return SCOPE + f"""
SELECT {_prefixed("s", "fad", ADS.columns)}, {_prefixed("aa", "fa", APP_ADS.columns)},
       {_prefixed("cd", "facd", CREATIVE_DETAILS.columns)}, {_prefixed("pic", "fc", APP_CREATIVES.columns)},
       {_prefixed("rv", "far", REVIEWS.columns)}, {_prefixed("camp", "fcd", campaign_columns)},
       ow.buid, ow.bid, ow.business_manager_id
FROM in_scope s
LEFT JOIN creative_details cd ON cd.adcreative_id = s.adcreative_id
LEFT JOIN app_ads aa ON aa.ad_id = s.ad_id
LEFT JOIN app_creatives pic ON pic.ad_id = aa.id
LEFT JOIN (SELECT * FROM reviews WHERE level = 'AD') rv ON rv.object_id = s.ad_id
LEFT JOIN campaigns camp ON camp.campaign_id = s.campaign_id
LEFT JOIN ownership ow ON ow.ad_account_id = s.ad_account_id
"""


AD_WIDE = _ad_wide()
