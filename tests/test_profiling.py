import pytest
from conftest import assert_same_rows, duck, sf_dir

from readerlens.plans import profiling as jobs

CASES = [
    ("table_shape", jobs.TABLE_SHAPE_SQL),
    ("describe_numeric", jobs.DESCRIBE_NUMERIC_SQL),
    ("distinct_values", jobs.DISTINCT_VALUES_SQL),
    ("value_counts", jobs.VALUE_COUNTS_SQL),
    ("user_activity", jobs.USER_ACTIVITY_SQL),
    ("title_popularity", jobs.TITLE_POPULARITY_SQL),
    ("activity_bands", jobs.ACTIVITY_BANDS_SQL),
    ("editions_per_title", jobs.EDITIONS_PER_TITLE_SQL),
    ("rating_histogram", jobs.RATING_HISTOGRAM_SQL),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL),
    ("top_values", jobs.TOP_VALUES_SQL),
    ("sorted_slice", jobs.SORTED_SLICE_SQL),
    ("user_activity_curve", jobs.USER_ACTIVITY_CURVE_SQL),
    ("item_activity_curve", jobs.ITEM_ACTIVITY_CURVE_SQL),
    ("data_quality_report", jobs.DATA_QUALITY_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


def test_sample_rows_laws(spark):
    d = sf_dir("sf0.01")
    a = jobs.sample_rows(spark, d, 50, seed=7)
    rows = a.collect()
    assert len(rows) == 50
    assert sorted(rows) == sorted(jobs.sample_rows(spark, d, 50, seed=7).collect())
    cleaned = jobs.prepared(spark, d).cleaned.select("user_id", "isbn", "item_id", "rating")
    assert a.exceptAll(cleaned).count() == 0
    assert sorted(rows) != sorted(jobs.sample_rows(spark, d, 50, seed=8).collect())
