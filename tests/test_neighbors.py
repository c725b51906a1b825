import pytest
from conftest import assert_same_rows, duck, sf_dir
from readerlens.plans import neighbors as jobs

CASES = [
    ("recommend_from_neighbors", jobs.RECOMMEND_FROM_NEIGHBORS_SQL),
    ("dedupe_ratings", jobs.DEDUPE_SQL),
    ("rating_matrix", jobs.RATING_MATRIX_SQL),
    ("center_ratings", jobs.CENTER_SQL),
    ("dense_id_index", jobs.DENSE_IDS_SQL),
    ("user_cosine", jobs.USER_COSINE_SQL),
    ("capped_pair_similarity", jobs.USER_COSINE_SQL),
    ("similar_users", jobs.SIMILAR_USERS_SQL),
    ("user_history", jobs.USER_HISTORY_SQL),
    ("knn_users", jobs.KNN_USERS_SQL),
    ("user_jaccard", jobs.USER_JACCARD_SQL),
    ("user_pearson", jobs.USER_PEARSON_SQL),
    ("recommend_top_items", jobs.RECOMMEND_TOP_ITEMS_SQL),
    ("cold_start_recommendations", jobs.COLD_START_SQL),
    ("nth_rated_item", jobs.NTH_RATED_SQL),
    ("top_rater", jobs.TOP_RATER_SQL),
    ("similar_items", jobs.SIMILAR_ITEMS_SQL),
    ("hybrid_recommendations", jobs.HYBRID_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


def test_pivot_items_on_made_up_rows(spark):
    from readerlens.operators.matrix import cells, pivot_items
    # Made-up ratings: a repeated cell, a reader with none of the chosen items.
    rows = spark.createDataFrame(
        [(1, "A", 8), (1, "A", 6), (1, "B", 3), (2, "B", 10), (3, "C", 5)],
        "user_id bigint, item_id string, rating int")
    got = {r["user_id"]: (r["A"], r["B"]) for r in pivot_items(cells(rows), rows, ["A", "B"]).collect()}
    assert got == {1: (7.0, 3.0), 2: (0.0, 10.0), 3: (0.0, 0.0)}
