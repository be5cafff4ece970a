"""Every job with a reference SQL statement gives the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from meridian.plans import documents, taxi, weblog, words
from tests.duckdb_compare import assert_same

CASES = [
    (words.word_frequency, words.WORD_FREQUENCY_DUCKDB),
    (words.word_frequency_space_split, words.WORD_FREQUENCY_SPACE_SPLIT_DUCKDB),
    (words.word_frequency_min_length, words.WORD_FREQUENCY_MIN_LENGTH_DUCKDB),
    (words.word_frequency_uncleaned, words.WORD_FREQUENCY_UNCLEANED_DUCKDB),
    (words.word_frequency_sql, words.WORD_FREQUENCY_SPACE_SPLIT_DUCKDB),
    (words.top_words, words.TOP_WORDS_DUCKDB),
    (words.last_words, words.LAST_WORDS_DUCKDB),
    (words.ranked_words, words.RANKED_WORDS_DUCKDB),
    (words.words_alphabetical, words.WORDS_ALPHABETICAL_DUCKDB),
    (words.words_reverse_alphabetical, words.WORDS_REVERSE_ALPHABETICAL_DUCKDB),
    (words.words_rarest_first, words.WORDS_RAREST_FIRST_DUCKDB),
    (words.words_commonest_first, words.WORDS_COMMONEST_FIRST_DUCKDB),
    (words.corpus_summary, words.CORPUS_SUMMARY_DUCKDB),
    (words.clean_lines, words.CLEAN_LINES_DUCKDB),
    (words.line_tokens, words.LINE_TOKENS_DUCKDB),
    (words.word_occurrences, words.WORD_OCCURRENCES_DUCKDB),
    (words.long_enough_lines, words.LONG_ENOUGH_LINES_DUCKDB),
    (documents.documents_word_frequency, documents.DOCUMENTS_WORD_FREQUENCY_DUCKDB),
    (documents.documents_top_words, documents.DOCUMENTS_TOP_WORDS_DUCKDB),
    (weblog.parse_access_lines, weblog.PARSE_ACCESS_LINES_DUCKDB),
    (weblog.distinct_clients, weblog.DISTINCT_CLIENTS_DUCKDB),
    (weblog.count_clients, weblog.COUNT_CLIENTS_DUCKDB),
    (weblog.count_clients_raw, weblog.COUNT_CLIENTS_RAW_DUCKDB),
    (weblog.interval_latency, weblog.INTERVAL_LATENCY_DUCKDB),
    (weblog.interval_latency_raw, weblog.INTERVAL_LATENCY_RAW_DUCKDB),
    (weblog.first_intervals, weblog.FIRST_INTERVALS_DUCKDB),
    (weblog.client_index, weblog.CLIENT_INDEX_DUCKDB),
    (weblog.client_index_raw, weblog.CLIENT_INDEX_RAW_DUCKDB),
    (weblog.client_index_latest_first, weblog.CLIENT_INDEX_LATEST_FIRST_DUCKDB),
    (weblog.client_index_ordered, weblog.CLIENT_INDEX_ORDERED_DUCKDB),
    (weblog.client_index_reversed, weblog.CLIENT_INDEX_REVERSED_DUCKDB),
    (weblog.intervals_chronological, weblog.INTERVALS_CHRONOLOGICAL_DUCKDB),
    (weblog.interval_latency_sql, weblog.INTERVAL_LATENCY_SQL_DUCKDB),
    (weblog.interval_clients_sql, weblog.INTERVAL_CLIENTS_SQL_DUCKDB),
    (taxi.load_trips, taxi.LOAD_TRIPS_DUCKDB),
    (taxi.trip_cells, taxi.TRIP_CELLS_DUCKDB),
    (taxi.trip_features, taxi.TRIP_FEATURES_DUCKDB),
    (taxi.in_bounds_trips, taxi.IN_BOUNDS_TRIPS_DUCKDB),
    (taxi.count_in_bounds, taxi.COUNT_IN_BOUNDS_DUCKDB),
    (taxi.valid_trips, taxi.VALID_TRIPS_DUCKDB),
    (taxi.pickup_density, taxi.PICKUP_DENSITY_DUCKDB),
    (taxi.pickup_density_map, taxi.PICKUP_DENSITY_MAP_DUCKDB),
    (taxi.area_demand, taxi.AREA_DEMAND_DUCKDB),
    (taxi.area_supply, taxi.AREA_SUPPLY_DUCKDB),
    (taxi.area_profitability, taxi.AREA_PROFITABILITY_DUCKDB),
    (taxi.area_profitability_zones, taxi.AREA_PROFITABILITY_ZONES_DUCKDB),
    (taxi.hourly_hotspots, taxi.HOURLY_HOTSPOTS_DUCKDB),
    (taxi.top_areas_per_hour, taxi.TOP_AREAS_PER_HOUR_DUCKDB),
    (taxi.top_areas_overall, taxi.TOP_AREAS_OVERALL_DUCKDB),
    (taxi.cell_zones, taxi.CELL_ZONES_DUCKDB),
    (taxi.hourly_index_percentile, taxi.HOURLY_INDEX_PERCENTILE_DUCKDB),
    (taxi.profitability_surface, taxi.PROFITABILITY_SURFACE_DUCKDB),
    (taxi.profitability_surface_masked, taxi.PROFITABILITY_SURFACE_MASKED_DUCKDB),
    (taxi.profitability_surface_zero_masked, taxi.PROFITABILITY_SURFACE_ZERO_MASKED_DUCKDB),
    (taxi.pickup_density_by_hour, taxi.PICKUP_DENSITY_BY_HOUR_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base_dir = request.getfixturevalue(scale)
    assert_same(job(spark, base_dir), sql, base_dir)
