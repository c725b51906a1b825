"""Top-n unseen items per user under a factor model, scored block by block.

An exact top-n over all items needs every (user, item) estimate. Users and
items are hashed into blocks; each (user block, item block) pair is one
group whose estimates are a small dense matrix product done with numpy in an
Arrow-batched pandas function, which keeps only each user's best n unseen
items of that block. A final per-user top-n over the blocks' survivors gives
the answer, so only users x n x item_blocks rows ever exist as Spark rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.operators.models import RATING_MAX, RATING_MIN, RatingModel
from readerlens.operators.ranking import top_k_within

OUT_SCHEMA = "user_id bigint, item_id string, estimate double"


def _frame(users, items, estimates) -> pd.DataFrame:
    return pd.DataFrame({"user_id": pd.Series(users, dtype="int64"),
                         "item_id": pd.Series(items, dtype=object).astype(str),
                         "estimate": pd.Series(estimates, dtype="float64")})


def _matrix(col: pd.Series) -> np.ndarray | None:
    """Stack factor arrays into a matrix; a missing array is a zero row."""
    present = [np.asarray(f, dtype=np.float64) for f in col if f is not None]
    if not present:
        return None
    width = len(present[0])
    return np.stack([np.asarray(f, dtype=np.float64) if f is not None else np.zeros(width) for f in col])


def _score_block(n: int, mu: float):
    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        base = users[users["kind"] == 0]
        seen = users[users["kind"] == 1]
        if base.empty or items.empty:
            return _frame(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=object), np.zeros(0))
        uid = base["user_id"].to_numpy()
        iid = items["item_id"].to_numpy()
        est = (mu + base["bias"].to_numpy(dtype=np.float64)[:, None]
               + items["bias"].to_numpy(dtype=np.float64)[None, :])
        p, q = _matrix(base["factors"]), _matrix(items["factors"])
        if p is not None and q is not None and p.shape[1] == q.shape[1]:
            est = est + p @ q.T
        est = np.clip(est, RATING_MIN, RATING_MAX)
        if not seen.empty:
            r = pd.Index(uid).get_indexer(seen["user_id"])
            c = pd.Index(iid).get_indexer(seen["item_id"])
            hit = (r >= 0) & (c >= 0)
            est[r[hit], c[hit]] = -np.inf
        order_items = np.argsort(iid, kind="stable")
        est_sorted = est[:, order_items]
        iid_sorted = iid[order_items]
        keep = min(n, len(iid_sorted))
        # Stable sort on -estimate keeps ascending item_id among equal estimates.
        top = np.argsort(-est_sorted, axis=1, kind="stable")[:, :keep]
        vals = np.take_along_axis(est_sorted, top, axis=1)
        rows_u = np.repeat(uid, keep)
        rows_i = iid_sorted[top].ravel()
        rows_e = vals.ravel()
        ok = np.isfinite(rows_e)
        return _frame(rows_u[ok], rows_i[ok], rows_e[ok])
    return run


# Target users and items per block: a block pair's score matrix has at most
# about BLOCK_SIZE^2 entries (128 MB of doubles at 4096).
BLOCK_SIZE = 4096


def top_n_unseen(model: RatingModel, seen: DataFrame, n: int = 10, user_blocks: int | None = None,
                 item_blocks: int | None = None) -> DataFrame:
    """user_id, rank, item_id, estimate: each user's n best items it has not rated.

    Block counts default to ceil(count / BLOCK_SIZE) for users and items;
    users are split at least into as many blocks as the session has default
    parallelism, so small inputs still use every core.
    """
    import math
    if user_blocks is None:
        spread = model.users.sparkSession.sparkContext.defaultParallelism
        user_blocks = max(spread, math.ceil(model.users.count() / BLOCK_SIZE))
    if item_blocks is None:
        item_blocks = max(1, math.ceil(model.items.count() / BLOCK_SIZE))
    users = model.users.select("user_id", F.coalesce("bias", F.lit(0.0)).alias("bias"),
                               *(["factors"] if model.has_factors else [F.lit(None).cast("array<float>")
                                                                       .alias("factors")]))
    items = model.items.select("item_id", F.coalesce("bias", F.lit(0.0)).alias("bias"),
                               *(["factors"] if model.has_factors else [F.lit(None).cast("array<float>")
                                                                       .alias("factors")]))
    ub = F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int")
    ib = F.pmod(F.xxhash64("item_id"), F.lit(item_blocks)).cast("int")
    every_ib = F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)))
    every_ub = F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1)))
    u_side = users.select(ub.alias("ub"), every_ib.alias("ib"), F.lit(0).alias("kind"), "user_id",
                          F.lit(None).cast("string").alias("item_id"), "bias", "factors")
    s_side = seen.select("user_id", "item_id").distinct().select(
        ub.alias("ub"), ib.alias("ib"), F.lit(1).alias("kind"), "user_id", "item_id",
        F.lit(None).cast("double").alias("bias"), F.lit(None).cast("array<float>").alias("factors"))
    i_side = items.select(every_ub.alias("ub"), ib.alias("ib"), "item_id", "bias", "factors")
    scored = (u_side.unionByName(s_side).groupBy("ub", "ib")
              .cogroup(i_side.groupBy("ub", "ib"))
              .applyInPandas(_score_block(n, float(model.mu)), OUT_SCHEMA))
    ranked = top_k_within(scored, ["user_id"], [F.col("estimate").desc(), F.col("item_id").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "estimate")
