"""Each job against an independent DuckDB statement of the same table."""

import pytest

from linewise.plans import access_log as A
from linewise.plans import forum as FO
from linewise.plans import cache_lifetimes, log_store, word_store
from linewise.plans import measurements as M
from linewise.plans import text as T
from tests.compare import assert_same_rows, duckdb_frame, spark_frame

CASES = [
    ("word_count", T.word_count_at, T.WORD_COUNT_SQL),
    ("normalized_word_count", T.normalized_word_count_at, T.NORMALIZED_WORD_COUNT_SQL),
    ("top_words", T.top_words_at, T.TOP_WORDS_SQL),
    ("word_count_by_file", T.word_count_by_file_at, T.WORD_COUNT_BY_FILE_SQL),
    ("top_words_by_file", T.top_words_by_file_at, T.TOP_WORDS_BY_FILE_SQL),
    ("top_words_daily", T.top_words_daily_at, T.TOP_WORDS_DAILY_SQL),
    ("word_frequency_ranked", T.word_frequency_ranked_at, T.WORD_FREQUENCY_RANKED_SQL),
    ("word_document_frequency", T.word_document_frequency_at, T.WORD_DOCUMENT_FREQUENCY_SQL),
    ("corpus_file_stats", T.corpus_file_stats_at, T.CORPUS_FILE_STATS_SQL),
    ("repeated_lines", T.repeated_lines_at, T.REPEATED_LINES_SQL),
    ("word_count_skew_report", T.word_count_skew_report_at, T.WORD_COUNT_SKEW_REPORT_SQL),
    ("period_mean", M.period_mean_at, M.PERIOD_MEAN_SQL),
    ("period_mean_merged", M.period_mean_merged_at, M.PERIOD_MEAN_MERGED_SQL),
    ("period_summaries", M.period_summaries_at, M.PERIOD_SUMMARIES_SQL),
    ("period_extremes", M.period_extremes_at, M.PERIOD_EXTREMES_SQL),
    ("station_period_mean", M.station_period_mean_at, M.STATION_PERIOD_MEAN_SQL),
    ("measurements_parsed", M.measurements_parsed_at, M.MEASUREMENTS_PARSED_SQL),
    ("measurement_rejects", M.measurement_rejects_at, M.MEASUREMENT_REJECTS_SQL),
    ("period_anomalies", M.period_anomalies_at, M.PERIOD_ANOMALIES_SQL),
    ("duplicate_readings", M.duplicate_readings_at, M.DUPLICATE_READINGS_SQL),
    ("reputation_score", FO.reputation_score_at, FO.REPUTATION_SCORE_SQL),
    ("reputation_score_stats", FO.reputation_score_stats_at, FO.REPUTATION_SCORE_STATS_SQL),
    ("users_parsed", FO.users_parsed_at, FO.USERS_PARSED_SQL),
    ("posts_parsed", FO.posts_parsed_at, FO.POSTS_PARSED_SQL),
    ("users_without_posts", FO.users_without_posts_at, FO.USERS_WITHOUT_POSTS_SQL),
    ("orphan_post_owners", FO.orphan_post_owners_at, FO.ORPHAN_POST_OWNERS_SQL),
    ("post_score_summaries", FO.post_score_summaries_at, FO.POST_SCORE_SUMMARIES_SQL),
    ("post_score_histogram", FO.post_score_histogram_at, FO.POST_SCORE_HISTOGRAM_SQL),
    ("top_users_by_mean_score", FO.top_users_by_mean_score_at, FO.TOP_USERS_BY_MEAN_SCORE_SQL),
    ("reputation_change", FO.reputation_change_at, FO.REPUTATION_CHANGE_SQL),
    ("user_reputation_latest", FO.user_reputation_latest_at, FO.USER_REPUTATION_LATEST_SQL),
    ("log_counts", A.log_counts_at, A.LOG_COUNTS_SQL),
    ("log_earliest", A.log_earliest_at, A.LOG_EARLIEST_SQL),
    ("slowest_requests", A.slowest_requests_at, A.SLOWEST_REQUESTS_SQL),
    ("valid_log_sorted", A.valid_log_sorted_at, A.VALID_LOG_SORTED_SQL),
    ("log_validity_breakdown", A.log_validity_breakdown_at, A.LOG_VALIDITY_BREAKDOWN_SQL),
    ("log_quarantine", A.log_quarantine_at, A.LOG_QUARANTINE_SQL),
    ("hourly_traffic", A.hourly_traffic_at, A.HOURLY_TRAFFIC_SQL),
    ("cache_hit_ratio_daily", A.cache_hit_ratio_daily_at, A.CACHE_HIT_RATIO_DAILY_SQL),
    ("cache_type_summary", A.cache_type_summary_at, A.CACHE_TYPE_SUMMARY_SQL),
    ("top_paths", A.top_paths_at, A.TOP_PATHS_SQL),
    ("top_clients", A.top_clients_at, A.TOP_CLIENTS_SQL),
    ("client_sessions", A.client_sessions_at, A.CLIENT_SESSIONS_SQL),
    ("log_dedup", A.log_dedup_at, A.LOG_DEDUP_SQL),
    ("late_arrivals", A.late_arrivals_at, A.LATE_ARRIVALS_SQL),
    ("log_valid_typed", A.log_valid_typed_at, A.LOG_VALID_TYPED_SQL),
    ("host_daily_traffic", A.host_daily_traffic_at, A.HOST_DAILY_TRAFFIC_SQL),
    ("access_log_parsed", A.access_log_parsed_at, A.ACCESS_LOG_PARSED_SQL),
    ("log_hot_key_report", A.log_hot_key_report_at, A.LOG_HOT_KEY_REPORT_SQL),
    ("mixed_records_parsed", FO.mixed_records_parsed_at, FO.MIXED_RECORDS_SQL),
    ("reputation_score_mixed", FO.reputation_score_mixed_at, FO.REPUTATION_SCORE_MIXED_SQL),
    ("forum_line_rejects", FO.forum_line_rejects_at, FO.FORUM_LINE_REJECTS_SQL),
    ("reputation_score_correlation", FO.reputation_score_correlation_at, FO.REPUTATION_SCORE_CORRELATION_SQL),
    ("measurement_file_quality", M.measurement_file_quality_at, M.MEASUREMENT_FILE_QUALITY_SQL),
    ("corpus_word_index", T.corpus_word_index_at, T.CORPUS_WORD_INDEX_SQL),
    ("station_coverage", M.station_coverage_at, M.STATION_COVERAGE_SQL),
    ("station_month_normals", M.station_month_normals_at, M.STATION_MONTH_NORMALS_SQL),
    ("client_retention", A.client_retention_at, A.CLIENT_RETENTION_SQL),
    ("mixed_line_rejects", FO.mixed_line_rejects_at, FO.MIXED_LINE_REJECTS_SQL),
    ("user_reputation_history", FO.user_reputation_history_at, FO.USER_REPUTATION_HISTORY_SQL),
    ("user_table_upsert", FO.user_table_upsert_at, FO.USER_TABLE_UPSERT_SQL),
    ("word_count_incremental", T.word_count_incremental_at, T.WORD_COUNT_SQL),
    ("top_words_last_week", T.top_words_last_week_at, T.TOP_WORDS_LAST_WEEK_SQL),
    ("word_pairs", T.word_pairs_at, T.WORD_PAIRS_SQL),
    ("document_keywords", T.document_keywords_at, T.DOCUMENT_KEYWORDS_SQL),
    ("station_daily_series", M.station_daily_series_at, M.STATION_DAILY_SERIES_SQL),
    ("response_time_medians", A.response_time_medians_at, A.RESPONSE_TIME_MEDIANS_SQL),
    ("mixed_score_file", FO.mixed_score_file_at, FO.MIXED_SCORE_FILE_SQL),
    ("post_scores_with_reputation", FO.post_scores_with_reputation_at, FO.POST_SCORES_WITH_REPUTATION_SQL),
    ("access_log_daily_load", log_store.access_log_daily_load_at, log_store.ACCESS_LOG_DAILY_LOAD_SQL),
    ("word_count_by_day", word_store.word_count_by_day_at, word_store.WORD_COUNT_BY_DAY_SQL),
    ("cache_lifetimes", cache_lifetimes.cache_lifetimes_at, cache_lifetimes.CACHE_LIFETIMES_SQL),
    ("period_mean_incremental", M.period_mean_incremental_at, M.PERIOD_MEAN_MERGED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = str(data_root / folder)
    actual = spark_frame(job(spark, data_dir))
    expected = duckdb_frame(data_dir, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)

