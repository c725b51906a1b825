import pytest
from conftest import assert_same_rows, duck, rows_of_spark, sf_dir

from readerlens.plans import features


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [("point_in_time_features", features.POINT_IN_TIME_SQL),
                                      ("predict_from_features", features.PREDICT_FROM_FEATURES_SQL)])
def test_matches_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same_rows(getattr(features, name)(spark, d), duck(d), sql)


def test_any_features_in_any_order(spark):
    d = sf_dir("sf0.001")
    one = features.predict_from_features(spark, d, ("previous_rating", "reader_ratings"), 3)
    assert rows_of_spark(one) == rows_of_spark(features.predict_from_features(spark, d, ("reader_ratings", "previous_rating"), 3))
    assert all(1 <= r["predicted"] <= 10 for r in one.collect())
