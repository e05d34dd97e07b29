"""Job entry points: each takes a Spark session and a table source and returns a DataFrame.

``source`` is a folder holding ``<table>.parquet`` for each input (or a ``{name}`` path template,
or a mapping of loaded DataFrames). Keyword parameters default to the dashboard's defaults: a
90-day look-back ending at the newest ad creation date, empty lookup ids and the standard ads
console link.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import versions
from adsight.params import DEFAULT_SNAPSHOT_TTL_SECONDS, ReportParams, to_date
from adsight.plans import approx, detail, disapproval, errors, extracts, inventory, quality, refresh, repairs
from adsight.plans.scope import resolve_params
from adsight.schemas import ADS, INPUT_NAMES, REVIEWS
from adsight.sinks import publish, snapshot
from adsight.sinks.bucketed import current_ads
from adsight.sources import jdbc
from adsight.sources.tables import Source, inputs_report, load_tables, table_path
from adsight.streaming import jobs as streams


def _params(spark: SparkSession, source: Source, as_of=None, days: int | None = None, **extra) -> ReportParams:
    """The report parameters; a default ``as_of`` is found from ``ads`` alone."""
    params = ReportParams(as_of=to_date(as_of), **({"days": days} if days is not None else {}), **extra)
    return params if params.as_of is not None else resolve_params(load_tables(spark, source, ["ads"]), params)


def _setup(spark: SparkSession, source: Source, as_of=None, days: int | None = None, tables: Iterable[str] = INPUT_NAMES, **extra):
    """Load the inputs and fix the parameters, both at once."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        params = pool.submit(_params, spark, source, as_of, days, **extra)
        return load_tables(spark, source, tables), params.result()


def load_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Row count and missing required columns of each input; stops if any required one is absent."""
    return inputs_report(spark, source)


def ad_detail(spark: SparkSession, source: Source, as_of: dt.date | str | None = None, days: int | None = None) -> DataFrame:
    """Recent ads of managed accounts with picture, review fan-out, campaign objective, manager and owner (14 columns)."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.ad_detail(tables, params)


def ad_wide(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """All 81 prefixed columns of the joined tables for recent managed ads."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.ad_wide(tables, params)


def ad_feedback(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """The ad detail with the review feedback split into an error label and a message."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.ad_feedback(tables, params)


def review_report(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """The linked error report: feedback detail with normalised account id and console link."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.review_report(tables, params)


def error_rows(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Report rows that carry an error label, owners not required."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.error_rows(tables, params)


def lookup_ad(spark: SparkSession, source: Source, ad_id: str = "", as_of=None, days=None) -> DataFrame:
    """Detail rows of one ad by its exact id."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.lookup_ad(detail.ad_detail(tables, params), ad_id)


def lookup_account(spark: SparkSession, source: Source, account_id: str = "", as_of=None, days=None) -> DataFrame:
    """Detail rows of one ad account by its exact, unnormalised id."""
    tables, params = _setup(spark, source, as_of, days)
    return detail.lookup_account(detail.ad_detail(tables, params), account_id)


def errors_by_owner_account_label(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per owner, normalised account and label, ordered by the keys."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_owner_account_label(tables, params)


def errors_by_day(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per update day, owner, normalised account and label, ordered by the keys."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_day(tables, params)


def errors_by_owner_account(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per owner and normalised account, ordered by the keys."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_owner_account(tables, params)


def errors_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per owner, ordered by owner."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_owner(tables, params)


def error_counts_all_grains(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """The four owner count tables in one result, tagged by grain."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.error_counts_all_grains(tables, params)


def account_error_links(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per owner, account and console link."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.account_error_links(tables, params)


def distinct_error_ads_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Per owner, distinct ads with an error label beside the error row count."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.distinct_error_ads_by_owner(tables, params)


def top_error_labels_by_owner(spark: SparkSession, source: Source, as_of=None, days=None, top: int = 3) -> DataFrame:
    """The most frequent error labels of each owner (three by default)."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.top_error_labels_by_owner(tables, params, top)


def rolling_errors_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Daily error rows per owner with a trailing seven-day total."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.rolling_errors_by_owner(tables, params)


def weekly_errors_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows and distinct labelled ads per owner and week of the update day."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.weekly_errors_by_owner(tables, params)


def errors_by_label(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows and distinct ads per label."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_label(tables, params)


def errors_by_objective(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per campaign objective and label."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_objective(tables, params)


def errors_by_campaign(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per campaign, objective and label."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_campaign(tables, params)


def campaign_objective_conflicts(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Campaigns listed with differing objectives and the error rows each version receives."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.campaign_objective_conflicts(tables, params)


def errors_by_effective_status(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Error rows per delivery status and label."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.errors_by_effective_status(tables, params)


def first_error_day(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """First and last update day of each label per normalised account."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.first_error_day(tables, params)


def label_messages(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Distinct label and message pairs with their rows and distinct ads."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.label_messages(tables, params)


def error_rate_by_account(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Share of report rows with an error label, per normalised account."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.error_rate_by_account(tables, params)


def sampled_error_counts(spark: SparkSession, source: Source, as_of=None, days=None, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimated error rows per label from a reproducible Bernoulli sample of report rows."""
    tables, params = _setup(spark, source, as_of, days)
    return errors.sampled_error_counts(tables, params, fraction, seed)


def recent_ads(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Ads created within the look-back before as_of; repeats and versions kept."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.recent_ads(tables, params)


def account_links(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """One ads console link per normalised account and business manager of the report."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.account_links(tables, params)


def ads_without_pictures(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Recent managed ads whose detail rows carry no picture."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.ads_without_pictures(tables, params)


def detail_fanout_by_ad(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Detail rows and in-scope versions per ad, exposing join fan-out."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.detail_fanout_by_ad(tables, params)


def owner_portfolio(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Per owner: distinct raw accounts, distinct ads and detail rows."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.owner_portfolio(tables, params)


def reviewed_ads_without_label(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Ads with ad-level reviews but no parsed error label on any detail row."""
    tables, params = _setup(spark, source, as_of, days)
    return inventory.reviewed_ads_without_label(tables, params)


def approx_distinct_ads_by_label(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Sketch estimate of distinct ads per error label."""
    tables, params = _setup(spark, source, as_of, days)
    return approx.approx_distinct_ads_by_label(tables, params)


def approx_error_ads_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Sketch estimate of distinct ads with an error label per owner."""
    tables, params = _setup(spark, source, as_of, days)
    return approx.approx_error_ads_by_owner(tables, params)


def approx_error_quantiles_by_owner(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Approximate median and 90th percentile of per-account error rows per owner."""
    tables, params = _setup(spark, source, as_of, days)
    return approx.approx_error_quantiles_by_owner(tables, params)


def approx_top_error_labels(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Labels holding at least 1% of labelled report rows, with their row counts."""
    tables, params = _setup(spark, source, as_of, days)
    return approx.approx_top_error_labels(tables, params)


def managed_account_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct managed account ids, compared as exact text."""
    return inventory.managed_account_ids(load_tables(spark, source, ["accounts"]))


def managed_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Ads rows whose account id is a managed account, each once."""
    return inventory.managed_ads(load_tables(spark, source, ["ads", "accounts"]))


def unmanaged_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Per raw account id not managed: its ads rows and distinct ads."""
    return inventory.unmanaged_ads(load_tables(spark, source, ["ads", "accounts"]))


def business_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Profiles whose first listed user is the owner, with the owner's id."""
    return inventory.business_owners(load_tables(spark, source, ["profiles"]))


def account_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct account, manager and owner links of every managed account."""
    return inventory.account_ownership(load_tables(spark, source, ["accounts", "managers", "profiles"]))


def account_owner_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct owners and matched managers per managed account id."""
    return inventory.account_owner_counts(load_tables(spark, source, ["accounts", "managers", "profiles"]))


def ads_with_creatives(spark: SparkSession, source: Source) -> DataFrame:
    """Every ads row with creative definitions and application pictures."""
    return inventory.ads_with_creatives(load_tables(spark, source, ["ads", "creative_details", "app_ads", "app_creatives"]))


def ads_with_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Every ads row with its ad-level reviews."""
    return inventory.ads_with_reviews(load_tables(spark, source, ["ads", "reviews"]))


def ads_with_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Every ads row with its campaign objective."""
    return inventory.ads_with_campaigns(load_tables(spark, source, ["ads", "campaigns"]))


def ads_with_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Every ads row with its managed account, manager and owner."""
    return inventory.ads_with_owners(load_tables(spark, source, ["ads", "accounts", "managers", "profiles"]))


def normalized_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Each raw account id of ads or accounts with its normalised form."""
    return inventory.normalized_accounts(load_tables(spark, source, ["ads", "accounts"]))


def review_error_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Ad-level review decisions per error code and summary."""
    return inventory.review_error_codes(load_tables(spark, source, ["reviews"]))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Per link of the join graph, references that point to nothing."""
    return quality.orphan_references(load_tables(spark, source))


def duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Row count and distinct row count of every input."""
    return quality.duplicate_rows(load_tables(spark, source))


def feedback_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Every ads row with its feedback split into label and message."""
    return quality.feedback_labels(load_tables(spark, source, ["ads"]))


def unlabelled_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Ads rows whose feedback text is present but yields no label."""
    return quality.unlabelled_feedback(load_tables(spark, source, ["ads"]))


def feedback_outcomes_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Per raw account: rows without feedback, unparsed and labelled."""
    return quality.feedback_outcomes_by_account(load_tables(spark, source, ["ads"]))


def creative_error_reuse(spark: SparkSession, source: Source) -> DataFrame:
    """Per creative: distinct ads and distinct ads with a label."""
    return quality.creative_error_reuse(load_tables(spark, source, ["ads"]))


def owner_parse_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """How the business user lists of profiles parse."""
    return quality.owner_parse_outcomes(load_tables(spark, source, ["profiles"]))


def latest_ad_versions(spark: SparkSession, source: Source, root: str | None = None) -> DataFrame:
    """The current state of every ad, merged into the stored current-state table by ad_id.

    The table under ``root`` (by default the session's work area, keyed by the source) keeps the
    version with the greatest updated_at per ad across every merge; the merged table is returned.
    """
    ads = load_tables(spark, source, ["ads"])["ads"]
    root = root or f"{publish.work_root(spark)}/current_ads/{publish.stable_key(source)}"
    table = current_ads(spark, root)
    table.merge(ads, publish.new_run_id())
    return table.read()


def error_worklist(spark: SparkSession, source: Source, as_of=None, days=None) -> DataFrame:
    """Ads to repair now, per owner: those whose current version carries an error label."""
    tables, params = _setup(spark, source, as_of, days, ["ads", "accounts", "managers", "profiles"])
    return repairs.error_worklist(tables, params)


def error_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """When each ad had which error label, and when it lost it."""
    return repairs.error_episodes(load_tables(spark, source, ["ads"])["ads"])


def _extracts(spark: SparkSession, source: Source, as_of, earlier_as_of, days):
    tables, params = _setup(spark, source, as_of, days, ["ads", "accounts", "ads_earlier", "accounts_earlier"])
    earlier = to_date(earlier_as_of) or extracts.extract_date(tables["ads_earlier"]) or params.as_of
    return (tables["ads"], tables["accounts"], params), (tables["ads_earlier"], tables["accounts_earlier"], params.with_as_of(earlier))


def label_catalogue_drift(spark: SparkSession, source: Source, as_of=None, earlier_as_of=None, days=None) -> DataFrame:
    """Error labels that only the later or only the earlier extract holds.

    ``earlier_as_of`` defaults to the day on which the earlier extract was taken, the last one in it.
    """
    return extracts.label_catalogue_drift(*_extracts(spark, source, as_of, earlier_as_of, days))


def error_changes(spark: SparkSession, source: Source, as_of=None, earlier_as_of=None, days=None) -> DataFrame:
    """Which ads gained an error label since the earlier extract, lost one, or left the report with it."""
    return extracts.error_changes(*_extracts(spark, source, as_of, earlier_as_of, days))


def disapproval_classifier(spark: SparkSession, source: Source, as_of=None, new_days: int = 30) -> DataFrame:
    """The risk that each new ad will be disapproved, learned from older ads."""
    tables, params = _setup(spark, source, as_of, tables=["ads", "creative_details", "campaigns", "app_creatives"])
    return disapproval.disapproval_risk(tables, params, new_days)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Counts of delivery status changes between consecutive versions of each ad."""
    return versions.status_transitions(load_tables(spark, source, ["ads"])["ads"])


def _require_path(source: Source) -> str:
    if not isinstance(source, str):
        raise TypeError("this job reads its inputs as files; pass the folder that holds them")
    return source


def report_refresh(spark: SparkSession, source: Source, as_of=None, days=None, ad_id: str = "", account_id: str = "", root: str | None = None) -> DataFrame:
    """Build and publish the nine dashboard tables together; one row per table with its rows.

    Tables land under ``root`` (by default a folder of the session's work area keyed by the
    source) in a new run folder and become current only when all nine writes have succeeded.
    """
    tables, params = _setup(spark, source, as_of, days, ad_id=ad_id, account_id=account_id)
    root = root or f"{publish.work_root(spark)}/reports/{publish.stable_key(source)}"
    return refresh.refresh_reports(spark, tables, params, root)


def detail_snapshot(spark: SparkSession, source: Source, as_of=None, days=None, ttl_seconds: float = DEFAULT_SNAPSHOT_TTL_SECONDS, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """The ad detail from a stored snapshot, rebuilt and republished once older than the TTL.

    The inputs are only looked at when a new snapshot is due, but for the date in ``ads`` where
    ``as_of`` is not given.
    """
    params = _params(spark, source, as_of, days)
    key = publish.stable_key(source, params.as_of, params.days)
    root = root or f"{publish.work_root(spark)}/detail_snapshot/{key}"
    return snapshot.cached_detail(spark, lambda: detail.ad_detail(load_tables(spark, source), params), root, key, ttl_seconds, now)


def owner_report_export(spark: SparkSession, source: Source, as_of=None, days=None, path: str | None = None) -> DataFrame:
    """Write review report rows with an owner into one partition per owner; return what was written."""
    tables, params = _setup(spark, source, as_of, days)
    path = path or f"{publish.work_root(spark)}/owner_exports/{publish.stable_key(source, params.as_of, params.days)}"
    return refresh.export_by_owner(detail.review_report(tables, params), path)


# Part of every stream's folder key: a change of a stream's plan or storage layout bumps it, so a new
# layout never resumes from a checkpoint written by an older one.
STREAM_LAYOUT = 4


def _stream_dirs(spark: SparkSession, job: str, *key) -> tuple[str, str]:
    base = f"{publish.work_root(spark)}/streams/{job}/{publish.stable_key(STREAM_LAYOUT, *key)}"
    return f"{base}/table", f"{base}/checkpoint"


def streaming_feedback_labels(spark: SparkSession, source: Source, stream_path: str | None = None) -> DataFrame:
    """Parse feedback of ads rows as they stream in; returns the landed table."""
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "ads"))
    out, checkpoint = _stream_dirs(spark, "feedback_labels", stream_path)
    return streams.feedback_labels(spark, streams.read_stream(spark, stream_path, ADS), out, checkpoint)


def streaming_ad_detail(spark: SparkSession, source: Source, as_of=None, days=None, stream_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the ad detail current as ads rows stream in against the other tables."""
    tables, params = _setup(spark, source, as_of, days)
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "ads"))
    out, checkpoint = _stream_dirs(spark, "ad_detail", stream_path, source, params.as_of, params.days)
    return streams.ad_detail(spark, streams.read_stream(spark, stream_path, ADS, files_per_batch), tables, params, out, checkpoint)


def streaming_error_counts(spark: SparkSession, source: Source, as_of=None, days=None, stream_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Owner, account and label error counts maintained while ads rows stream in."""
    tables, params = _setup(spark, source, as_of, days)
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "ads"))
    out, checkpoint = _stream_dirs(spark, "error_counts", stream_path, source, params.as_of, params.days)
    return streams.error_counts(spark, streams.read_stream(spark, stream_path, ADS, files_per_batch), tables, params, out, checkpoint)


def streaming_daily_errors(spark: SparkSession, source: Source, as_of=None, days=None, stream_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily error counts maintained while ads rows stream in, late rows included."""
    tables, params = _setup(spark, source, as_of, days)
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "ads"))
    out, checkpoint = _stream_dirs(spark, "daily_errors", stream_path, source, params.as_of, params.days)
    return streams.daily_errors(spark, streams.read_stream(spark, stream_path, ADS, files_per_batch), tables, params, out, checkpoint)


def streaming_review_ingest(spark: SparkSession, source: Source, stream_path: str | None = None) -> DataFrame:
    """Land streamed review decisions, each review id once."""
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "reviews"))
    out, checkpoint = _stream_dirs(spark, "review_ingest", stream_path)
    return streams.review_ingest(spark, streams.read_stream(spark, stream_path, REVIEWS), out, checkpoint)


def streaming_ads_upsert(spark: SparkSession, source: Source, stream_path: str | None = None) -> DataFrame:
    """Merge streamed ad versions into the current-state ad table."""
    stream_path = stream_path or streams.source_path(spark, table_path(_require_path(source), "ads"))
    out, checkpoint = _stream_dirs(spark, "ads_upsert", stream_path)
    return streams.ads_upsert(spark, streams.read_stream(spark, stream_path, ADS), out, checkpoint)


def warehouse_extract(spark: SparkSession, url: str, query: str, as_of=None, days: int | None = None, **options) -> DataFrame:
    """Run the detail query inside a relational database and load its result with its own column names.

    ``url`` and ``options`` (user, password, driver, and partition bounds for parallel range
    reads) go to Spark's JDBC source. Connection or query failures raise.
    """
    return jdbc.read_detail(spark, url, query, as_of=to_date(as_of), days=days, **options)
