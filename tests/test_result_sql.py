"""Jobs whose result plain SQL can state, compared with DuckDB over the
same input tables."""

import os

import pytest

from eventlake.plans import events, generation, storage
from tests.support import duck, duck_rows, spark_rows

CASES = [
    (storage.daily_category_counts, storage.EVENTS_PER_DAY_AND_CATEGORY_SQL),
    (storage.write_by_category, storage.ENVELOPE_ROWS_SQL),
    (storage.scan_events, storage.ENVELOPE_ROWS_SQL),
    (storage.relayout_by_date, storage.DATED_ROWS_SQL),
    (storage.scan_dated_layout, storage.DATED_STORE_ROWS_SQL),
    (storage.compact_dated_store, storage.DATED_STORE_ROWS_SQL),
    (storage.backfill_dated_store, storage.BACKFILLED_STORE_SQL),
    (storage.erase_entities, storage.STORE_WITHOUT_ERASED_SQL),
    (storage.entity_point_lookup, storage.ENTITY_DAYS_SQL),
    (storage.time_range_scan, storage.TIME_RANGE_ROWS_SQL),
    (storage.count_events, storage.ROW_COUNT_SQL),
    (storage.preview_events, storage.FIRST_TWENTY_ROWS_SQL),
    (events.dedupe_event_log, events.COPIES_PER_ROW_SQL),
    (events.duplicate_event_report, events.SURPLUS_REPEATS_PER_DAY_SQL),
    (events.late_event_report, events.LATE_EVENTS_PER_DAY_SQL),
    (events.entity_id_hash_job, events.USER_ENTITY_IDS_SQL),
    (events.event_envelope, events.EVENTS_AS_ENVELOPE_SQL),
    (generation.range_source, generation.REQUEST_KEYS_SQL),
    (generation.draw_pool_id, generation.POOL_USER_IDS_SQL),
    (generation.draw_choice, generation.PAYMENT_AND_OPT_IN_SQL),
    (generation.draw_int, generation.MINUTES_AND_ITEM_COUNTS_SQL),
    (generation.draw_amount, generation.DURATION_AND_PRICE_SQL),
    (generation.draw_timestamp, generation.WINDOW_TIMESTAMPS_SQL),
    (generation.draw_template, generation.ADDRESS_AND_VALUES_SQL),
    (generation.entity_id_uuid, generation.KEYED_UUIDS_SQL),
    (generation.realistic_text, generation.VOCABULARY_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    df = job(spark, path)
    got = spark_rows(df)
    want = duck_rows(duck(path), sql, df.columns)
    assert len(got) == len(want)
    assert got == want
