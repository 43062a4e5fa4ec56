"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the landed tables registered as views under their own names and returns
the query's columns. The tests compare the Spark result with DuckDB's on the same tables. The
statements live beside the queries they state, in :mod:`screenline.plans`.
"""

from __future__ import annotations

from screenline.plans import api, archive, demand, jobs, listing, merge, trace


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "read_screenings_csv": merge.READ_SCREENINGS_CSV_SQL,
        "conform_columns": merge.CONFORM_COLUMNS_SQL,
        "default_event_type": merge.DEFAULT_EVENT_TYPE_SQL,
        "dedupe_keep_first": merge.DEDUPE_KEEP_FIRST_SQL,
        "merge_sources": merge.MERGE_SOURCES_SQL,
        "merge_report": merge.MERGE_REPORT_SQL,
        "rejected_files": merge.REJECTED_FILES_SQL,
        "schedule_churn": merge.SCHEDULE_CHURN_SQL,
        "venue_daily_capacity": merge.VENUE_DAILY_CAPACITY_SQL,
        "title_alias_groups": merge.TITLE_ALIAS_GROUPS_SQL,
        "chain_screening_counts": merge.CHAIN_SCREENING_COUNTS_SQL,
        "latest_snapshot": merge.LATEST_SNAPSHOT_SQL,
        "first_available_snapshot": merge.FIRST_AVAILABLE_SNAPSHOT_SQL,
        "processing_dates": merge.PROCESSING_DATES_SQL,
        "filter_dates": merge.FILTER_DATES_SQL,
        "filter_upcoming": merge.FILTER_UPCOMING_SQL,
        "filter_weekend": merge.FILTER_WEEKEND_SQL,
        "weekly_diff": merge.WEEKLY_DIFF_SQL,
        "title_format": merge.TITLE_FORMAT_SQL,
        "title_language": merge.TITLE_LANGUAGE_SQL,
        "first_time": merge.FIRST_TIME_SQL,
        "canonical_title": merge.CANONICAL_TITLE_SQL,
        "leftmost_format": merge.LEFTMOST_FORMAT_SQL,
        "classify_chain": merge.CLASSIFY_CHAIN_SQL,
        "filter_title_keywords": merge.FILTER_TITLE_KEYWORDS_SQL,
        "city_dimension": merge.CITY_DIMENSION_SQL,
        "normalized_merge": merge.NORMALIZED_MERGE_SQL,
        "typed_screenings": merge.TYPED_SCREENINGS_SQL,
        "fetch_outcomes": listing.FETCH_OUTCOMES_SQL,
        "http_error_report": listing.HTTP_ERROR_REPORT_SQL,
        "day_name": listing.DAY_NAME_SQL,
        "resolve_day_name": listing.RESOLVE_DAY_NAME_SQL,
        "date_range": listing.DATE_RANGE_SQL,
        "select_sources": jobs.SELECT_SOURCES_SQL,
        "request_plan": jobs.REQUEST_PLAN_SQL,
        "api_films": api.API_FILMS_SQL,
        "dimension_last_wins": api.DIMENSION_LAST_WINS_SQL,
        "api_events": api.API_EVENTS_SQL,
        "attribute_format": api.ATTRIBUTE_FORMAT_SQL,
        "join_events_films": api.JOIN_EVENTS_FILMS_SQL,
        "attribute_language": api.ATTRIBUTE_LANGUAGE_SQL,
        "api_venues": api.API_VENUES_SQL,
        "resolve_city": api.RESOLVE_CITY_SQL,
        "join_events_venues": api.JOIN_EVENTS_VENUES_SQL,
        "city_fallback_venues": api.CITY_FALLBACK_VENUES_SQL,
        "backfill_archive": archive.BACKFILL_ARCHIVE_SQL,
        "publish_merged_days": archive.PUBLISH_MERGED_DAYS_SQL,
        "seat_sales_history": demand.SEAT_SALES_HISTORY_SQL,
        "seat_demand_by_slot": demand.SEAT_DEMAND_BY_SLOT_SQL,
        "film_weekly_chart": demand.FILM_WEEKLY_CHART_SQL,
        "programme_history": trace.PROGRAMME_HISTORY_SQL,
    }
