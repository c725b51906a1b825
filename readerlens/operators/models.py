"""Rating models: damped and regularized biases, and biased matrix
factorization (biases plus ALS factors on the residuals).

A model is a set of tables: the global mean, a user table and an item table
(bias, optionally a factor array). Scoring joins pairs to those tables, so it
is the same for a freshly fitted model and for one reloaded from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.functions.columns import dot
from readerlens.operators.common import scalar_row
from readerlens.operators.matrix import with_dense_ids

RATING_MIN, RATING_MAX = 1.0, 10.0


@dataclass
class RatingModel:
    mu: float
    users: DataFrame   # user_id, bias, n [, factors]
    items: DataFrame   # item_id, bias, n [, factors]

    @property
    def has_factors(self) -> bool:
        return "factors" in self.users.columns and "factors" in self.items.columns

    def bias_table(self) -> DataFrame:
        """kind, id, bias, n: one global row, then one row per item and per user."""
        spark = self.users.sparkSession
        n_all = self.items.agg(F.sum("n")).first()[0] or 0
        glob = spark.createDataFrame([("global", "all", float(self.mu), int(n_all))],
                                     "kind string, id string, bias double, n bigint")
        items = self.items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"),
                                  "bias", F.col("n").cast("bigint"))
        users = self.users.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"),
                                  "bias", F.col("n").cast("bigint"))
        return glob.unionByName(items).unionByName(users)

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        spark.createDataFrame([(float(self.mu),)], "mu double").write.parquet(f"{path}/global")
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        mu = spark.read.parquet(f"{path}/global").first()["mu"]
        return RatingModel(mu, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def estimate(model: RatingModel, pairs: DataFrame, clip: bool = True) -> DataFrame:
    """Add ``estimate`` = mu + b_u + b_i (+ p_u . q_i); unknown terms are 0."""
    u = model.users.select("user_id", F.col("bias").alias("_bu"),
                           *([F.col("factors").alias("_pu")] if model.has_factors else []))
    i = model.items.select("item_id", F.col("bias").alias("_bi"),
                           *([F.col("factors").alias("_qi")] if model.has_factors else []))
    j = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    e = F.lit(float(model.mu)) + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bi"), F.lit(0.0))
    if model.has_factors:
        e = e + F.coalesce(dot(F.col("_pu"), F.col("_qi")), F.lit(0.0))
    if clip:
        e = F.least(F.lit(RATING_MAX), F.greatest(F.lit(RATING_MIN), e))
    return j.withColumn("estimate", e).drop("_bu", "_bi", "_pu", "_qi")


def rounded(col: str = "estimate"):
    return F.bround(F.col(col)).cast("int")


def fit_biases(rows: DataFrame, damping: float = 10.0) -> RatingModel:
    """Damped biases: item first, then user on the item residuals."""
    mu = scalar_row(rows.agg(F.avg("rating").alias("mu")))["mu"]
    r = rows.select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    items = r.groupBy("item_id").agg((F.sum(F.col("r") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(damping)))
                                     .alias("bias"), F.count(F.lit(1)).alias("n"))
    users = (r.join(items.select("item_id", F.col("bias").alias("_bi")), "item_id")
             .groupBy("user_id").agg((F.sum(F.col("r") - F.lit(mu) - F.col("_bi"))
                                      / (F.count(F.lit(1)) + F.lit(damping))).alias("bias"),
                                     F.count(F.lit(1)).alias("n")))
    return RatingModel(mu, users, items)


def fit_regularized_biases(rows: DataFrame, lam: float = 10.0, tol: float = 1e-10,
                           max_iter: int = 500) -> RatingModel:
    """Biases minimizing squared error plus lam * (sum of squared biases).

    Alternating exact updates (each bias set solved given the other) are
    coordinate descent on a strictly convex quadratic, so they converge to
    the unique minimizer; iteration stops when no bias moves more than
    ``tol``, and fails if ``max_iter`` passes do not get there. Bias tables are checkpointed each pass to keep lineage short.
    """
    mu = scalar_row(rows.agg(F.avg("rating").alias("mu")))["mu"]
    r = rows.select("user_id", "item_id", (F.col("rating").cast("double") - F.lit(mu)).alias("res"))
    n_u = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    n_i = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    bu = n_u.select("user_id", F.lit(0.0).alias("bu"))
    bi = None
    for _ in range(max_iter):
        bi = (r.join(bu, "user_id").groupBy("item_id")
              .agg((F.sum(F.col("res") - F.col("bu")) / (F.count(F.lit(1)) + F.lit(lam))).alias("bi"))
              ).checkpoint()
        new_bu = (r.join(bi, "item_id").groupBy("user_id")
                  .agg((F.sum(F.col("res") - F.col("bi")) / (F.count(F.lit(1)) + F.lit(lam))).alias("bu"))
                  ).checkpoint()
        # Item biases are an averaging (non-expanding) map of the user biases,
        # so once the user biases stop moving the item biases have too.
        du = scalar_row(new_bu.join(bu.withColumnRenamed("bu", "_old"), "user_id")
                        .agg(F.max(F.abs(F.col("bu") - F.col("_old"))).alias("d")))["d"] or 0.0
        bu = new_bu
        if du < tol:
            break
    else:
        raise RuntimeError(f"the biases still move by {du} after {max_iter} passes")
    users = bu.join(n_u, "user_id").select("user_id", F.col("bu").alias("bias"), "n")
    items = bi.join(n_i, "item_id").select("item_id", F.col("bi").alias("bias"), "n")
    return RatingModel(mu, users, items)


def fit_factor_model(rows: DataFrame, n_factors: int = 80, reg: float = 0.04, damping: float = 10.0,
                     max_iter: int = 10, seed: int = 42) -> RatingModel:
    """mu + b_u + b_i + p_u . q_i: damped biases, then ALS factors on the residuals.

    Spark's ALS needs 32-bit ids, so readers and items get dense indexes
    first (rows that already carry user_idx and item_idx are used as they
    are, so repeated fits share one index); factors are mapped back to the
    original ids for storage.
    """
    from pyspark.ml.recommendation import ALS

    base = fit_biases(rows, damping)
    if "user_idx" in rows.columns and "item_idx" in rows.columns:
        ids = rows.select("user_id", "item_id", "rating", "user_idx", "item_idx")
    else:
        ids = with_dense_ids(rows.select("user_id", "item_id", "rating"))
    res = estimate(base, ids, clip=False).withColumn(
        "residual", F.col("rating").cast("double") - F.col("estimate"))
    als = ALS(rank=n_factors, maxIter=max_iter, regParam=reg, userCol="user_idx", itemCol="item_idx",
              ratingCol="residual", seed=seed, coldStartStrategy="nan", nonnegative=False)
    fitted = als.fit(res.select("user_idx", "item_idx", "residual"))
    umap = ids.select("user_id", "user_idx").distinct()
    imap = ids.select("item_id", "item_idx").distinct()
    uf = fitted.userFactors.join(umap, F.col("id") == F.col("user_idx")).select(
        "user_id", F.col("features").alias("factors"))
    itf = fitted.itemFactors.join(imap, F.col("id") == F.col("item_idx")).select(
        "item_id", F.col("features").alias("factors"))
    users = base.users.join(uf, "user_id", "left")
    items = base.items.join(itf, "item_id", "left")
    return RatingModel(base.mu, users, items)


def errors(scored: DataFrame, pred: str = "estimate", truth: str = "rating") -> DataFrame:
    """n, rmse, mae of ``pred`` against ``truth``."""
    e = F.col(pred) - F.col(truth).cast("double")
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                      F.avg(F.abs(e)).alias("mae"))
