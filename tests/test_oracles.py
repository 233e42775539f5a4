"""Jobs compared with their results stated in SQL, run by DuckDB over the same tables, on the
regular tables and on the small copy with nulls, repeated rows and keys."""

import os

import pytest

from compare import assert_same
from quarry.plans import claims, contacts, health, io, production, profiling, reduction, text, weblogs

CASES = [
    (weblogs.parse_common_log, weblogs.PARSE_COMMON_LOG_SQL),
    (weblogs.parse_combined_log, weblogs.PARSE_COMBINED_LOG_SQL),
    (weblogs.parse_service_log, weblogs.PARSE_SERVICE_LOG_SQL),
    (weblogs.filter_matching_lines, weblogs.FILTER_MATCHING_LINES_SQL),
    (weblogs.daily_unique_visitors, weblogs.DAILY_UNIQUE_VISITORS_SQL),
    (weblogs.weblog_bytes_profile, weblogs.WEBLOG_BYTES_PROFILE_SQL),
    (profiling.infer_datatypes, profiling.INFER_DATATYPES_SQL),
    (profiling.profile_all_columns_types, profiling.PROFILE_ALL_COLUMNS_TYPES_SQL),
    (profiling.numeric_profile, profiling.NUMERIC_PROFILE_SQL),
    (profiling.pattern_profile, profiling.PATTERN_PROFILE_SQL),
    (profiling.pattern_split, profiling.PATTERN_SPLIT_SQL),
    (profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    (profiling.exact_quartiles, profiling.EXACT_QUARTILES_SQL),
    (claims.check_datatype, claims.CHECK_DATATYPE_SQL),
    (claims.impute_median, claims.IMPUTE_MEDIAN_SQL),
    (claims.impute_constant, claims.IMPUTE_CONSTANT_SQL),
    (claims.referential_check, claims.REFERENTIAL_CHECK_SQL),
    (claims.range_check, claims.RANGE_CHECK_SQL),
    (claims.claims_regex_validation, claims.CLAIMS_REGEX_VALIDATION_SQL),
    (claims.claims_constraint_validation, claims.CLAIMS_CONSTRAINT_VALIDATION_SQL),
    (claims.claims_smoothing_outliers, claims.CLAIMS_SMOOTHING_OUTLIERS_SQL),
    (production.convert_unit_costs, production.CONVERT_UNIT_COSTS_SQL),
    (production.production_integration, production.PRODUCTION_INTEGRATION_SQL),
    (production.production_cost_cube, production.PRODUCTION_COST_CUBE_SQL),
    (production.production_cost_rollup, production.PRODUCTION_COST_ROLLUP_SQL),
    (production.production_min_max_normalize, production.PRODUCTION_MIN_MAX_NORMALIZE_SQL),
    (production.production_pairwise_distance, production.PRODUCTION_PAIRWISE_DISTANCE_SQL),
    (production.concept_hierarchy, production.CONCEPT_HIERARCHY_SQL),
    (production.production_monthly_uniques, production.PRODUCTION_MONTHLY_UNIQUES_SQL),
    (production.production_to_xml, production.PRODUCTION_TO_XML_SQL),
    (reduction.equal_width_histogram, reduction.EQUAL_WIDTH_HISTOGRAM_SQL),
    (reduction.consecutive_row_ids, reduction.CONSECUTIVE_ROW_IDS_SQL),
    (reduction.feature_vectors, reduction.FEATURE_VECTORS_SQL),
    (reduction.covariance_correlation, reduction.COVARIANCE_CORRELATION_SQL),
    (text.remove_stopwords, text.REMOVE_STOPWORDS_SQL),
    (text.text_vocabulary_cleanse, text.TEXT_VOCABULARY_CLEANSE_SQL),
    (text.spelling_check, text.SPELLING_CHECK_SQL),
    (lambda s, d: text.text_tfidf(s, d, stem=False), text.TEXT_TFIDF_UNSTEMMED_SQL),
    (contacts.expand_title_abbreviations, contacts.EXPAND_TITLE_ABBREVIATIONS_SQL),
    (contacts.similar_title_pairs, contacts.SIMILAR_TITLE_PAIRS_SQL),
    (health.topic_related_links, health.TOPIC_RELATED_LINKS_SQL),
    (io.store_delimited, io.STORE_DELIMITED_SQL),
    (io.store_json, io.STORE_JSON_SQL),
    (io.store_wide_column, io.STORE_WIDE_COLUMN_SQL),
    (io.load_wide_column, io.LOAD_WIDE_COLUMN_SQL),
    (io.store_load_documents, io.STORE_LOAD_DOCUMENTS_SQL),
    (io.store_transactions_xml, io.STORE_TRANSACTIONS_XML_SQL),
]


def _id(case):
    fn = case[0]
    return getattr(fn, "__name__", "job")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[f"{i}-{_id(c)}" for i, c in enumerate(CASES)])
def test_job_matches_sql(spark, case, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = case
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("threshold", [100, 250])
def test_daily_visitor_pairs_with_lower_threshold(spark, threshold):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = weblogs.DAILY_UNIQUE_VISITORS_SQL.replace("2600", str(threshold))
    df = weblogs.daily_unique_visitors(spark, base, threshold=threshold)
    assert df.count() > 0
    assert_same(df, base, sql, ordered=True)
