"""Expected-result SQL (DuckDB dialect) for queries whose result SQL can state
exactly, over the tables registered as views under their own names.  The
tests compare each query with its SQL."""

from __future__ import annotations

from crisisflow.plans.feature_jobs import BAG_OF_WORDS_SQL, WORD_INDEX_SQL
from crisisflow.plans.incident_reports import (ALERT_LATENCY_PROFILE_SQL, INCIDENT_ALERT_DELAY_SQL,
                                               INCIDENT_SESSIONS_SQL, LIVE_VOCABULARY_DRIFT_SQL)
from crisisflow.plans.post_reports import (CLASS_BALANCE_SQL, CLASS_CORPUS_SQL, CLEAN_MARKUP_SQL,
                                           CLEAN_SOCIAL_SQL, NULL_PROFILE_SQL,
                                           TOP_WORDS_PER_CLASS_SQL, CORPUS_UNION_SQL,
                                           DISTINCT_KEYWORDS_SQL, FIRST_ROWS_SQL,
                                           HOLDOUT_SPLIT_SQL, KEYWORD_LIST_LOAD_SQL,
                                           KEYWORD_MATCH_SQL, KEYWORD_TARGET_RATES_SQL,
                                           LENGTH_QUARTILES_SQL, LONGEST_TEXT_SQL,
                                           MIN_WORDS_FILTER_SQL, MISSING_VALUE_NORMALIZE_SQL,
                                           REGEX_TOKENS_SQL, REPEATED_TEXT_AUDIT_SQL,
                                           ROW_COUNTS_SQL, WORD_COUNT_SQL)
from crisisflow.plans.status_reports import (APPROX_TOP_KEYWORDS_SQL, ARRIVAL_LAG_PROFILE_SQL,
                                             KEYWORD_MENTIONS_SLICE_SQL, KEYWORD_WINDOW_COUNTS_SQL,
                                             LANGUAGE_FILTER_SQL, LOCATION_BURST_ALERTS_SQL,
                                             LANGUAGE_MIX_SQL, LOCATION_COVERAGE_SQL, REDELIVERY_REPORT_SQL,
                                             STATUS_INGEST_SQL, STATUS_REJECTS_SQL,
                                             STATUS_TEXT_FEED_SQL)
from crisisflow.plans.wire_jobs import (RECORD_FIRST_ONLY_SQL, STATUS_WIRE_ENCODE_SQL,
                                        STREAM_CLEAN_RECORDS_SQL,
                                        WIRE_RECORD_DECODE_SQL, WIRE_RECORD_REASSEMBLY_SQL)

EXPECTED_SQL: dict[str, str] = {
    "alert_latency_profile": ALERT_LATENCY_PROFILE_SQL,
    "incident_alert_delay": INCIDENT_ALERT_DELAY_SQL,
    "incident_sessions": INCIDENT_SESSIONS_SQL,
    "live_vocabulary_drift": LIVE_VOCABULARY_DRIFT_SQL,
    "approx_top_keywords": APPROX_TOP_KEYWORDS_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "bag_of_words": BAG_OF_WORDS_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "class_corpus": CLASS_CORPUS_SQL,
    "clean_markup": CLEAN_MARKUP_SQL,
    "clean_social": CLEAN_SOCIAL_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "top_words_per_class": TOP_WORDS_PER_CLASS_SQL,
    "word_index": WORD_INDEX_SQL,
    "corpus_union": CORPUS_UNION_SQL,
    "distinct_keywords": DISTINCT_KEYWORDS_SQL,
    "first_rows": FIRST_ROWS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "keyword_list_load": KEYWORD_LIST_LOAD_SQL,
    "keyword_match": KEYWORD_MATCH_SQL,
    "keyword_mentions_slice": KEYWORD_MENTIONS_SLICE_SQL,
    "keyword_window_counts": KEYWORD_WINDOW_COUNTS_SQL,
    "location_burst_alerts": LOCATION_BURST_ALERTS_SQL,
    "location_burst_stream": LOCATION_BURST_ALERTS_SQL,
    "language_filter": LANGUAGE_FILTER_SQL,
    "language_mix": LANGUAGE_MIX_SQL,
    "location_coverage": LOCATION_COVERAGE_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "status_ingest": STATUS_INGEST_SQL,
    "status_stream_dedup": STATUS_INGEST_SQL,
    "status_rejects": STATUS_REJECTS_SQL,
    "status_text_feed": STATUS_TEXT_FEED_SQL,
    "status_wire_encode": STATUS_WIRE_ENCODE_SQL,
    "stream_clean_records": STREAM_CLEAN_RECORDS_SQL,
    "keyword_target_rates": KEYWORD_TARGET_RATES_SQL,
    "longest_text": LONGEST_TEXT_SQL,
    "length_quartiles": LENGTH_QUARTILES_SQL,
    "min_words_filter": MIN_WORDS_FILTER_SQL,
    "missing_value_normalize": MISSING_VALUE_NORMALIZE_SQL,
    "regex_tokens": REGEX_TOKENS_SQL,
    "repeated_text_audit": REPEATED_TEXT_AUDIT_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "word_count": WORD_COUNT_SQL,
    "record_first_only": RECORD_FIRST_ONLY_SQL,
    "wire_record_decode": WIRE_RECORD_DECODE_SQL,
    "wire_record_reassembly": WIRE_RECORD_REASSEMBLY_SQL,
}
