"""Recommending products, learned from what members who touched one product went on to buy.

For each pair of products, members who touched the one and bought the other are counted: an
item-to-item model. Each member counts once per pair however busy they are, so an account with a
large share of all events teaches no more than anyone else. Products that few members touched
lean on how popular the other is overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.operators.dedupe import distinct_rows, placed
from shoplens.session import ship_package
from shoplens.sources.tables import written

#: Members by whom the popularity of a product counts among those who touched another one.
PRIOR_MEMBERS = 20
MEMBERS_AT_ONCE = 1000


def member_products(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each product a known member had events with, and whether they bought it.

    Re-sent events change nothing here, so they need not be removed first. Events are placed by
    member and product, which spreads those of a very busy member.
    -> user_id, product_id, bought
    """
    bought = F.coalesce(F.max(F.col("event_type") == "purchase"), F.lit(False))
    known = events.where(F.col("user_id").isNotNull()).select("user_id", "product_id", "event_type")
    return (placed(known, "user_id", "product_id").groupBy("user_id", "product_id")
            .agg(bought.alias("bought")).transform(placed, "user_id")
            .join(distinct_rows(users, "user_id"), "user_id", "left_semi"))


def bought_after(baskets: DataFrame, products: int) -> np.ndarray:
    """How many members touched product ``i`` and bought ``j``, for the first ``products``."""
    counts = np.zeros((products, products))
    pairs = (baskets.select(F.explode("touched").alias("i"), "bought")
             .select("i", F.explode("bought").alias("j"))
             .where((F.col("i") < products) & (F.col("j") < products) & (F.col("i") != F.col("j")))
             .groupBy("i", "j").agg(F.count("*").alias("n")).toArrow())
    counts[pairs["i"].to_numpy(), pairs["j"].to_numpy()] = pairs["n"].to_numpy()
    return counts


def _recommend(chances: np.ndarray, popularity: np.ndarray, ids: np.ndarray, k: int):
    """Members' products -> their ``k`` best products not bought yet."""
    known = len(chances)

    def best(touched: list[int], bought: list[int], scores: np.ndarray) -> tuple:
        scores[[i for i in bought if i < known]] = -1
        # Products outside the model go by their popularity; they are in that order already.
        taken = set(bought)
        rest = [i for i in range(known, min(len(ids), known + len(taken) + k)) if i not in taken][:k]
        places = np.append(np.argpartition(-scores, min(k, known - 1))[:k], rest).astype(int)
        values = np.append(scores, popularity[known:] / (len(touched) + 1))[places]
        order = np.lexsort((places, -values))[:k]
        order = order[values[order] >= 0]
        return ids[places[order]], values[order]

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), MEMBERS_AT_ONCE):
                part = batch.slice(at, MEMBERS_AT_ONCE)
                touched, bought = part["touched"].to_pylist(), part["bought"].to_pylist()
                sizes = np.array([len(t) for t in touched])
                items = np.concatenate(touched).astype(int)
                rows = np.repeat(np.arange(len(part)), sizes)
                uses = np.zeros((len(part), known))
                uses[rows[items < known], items[items < known]] = 1
                scores = (uses @ chances + popularity[:known]) / (sizes[:, None] + 1)
                found = [best(*member) for member in zip(touched, bought, scores)]
                counts = np.array([len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part["user_id"].take(pa.array(np.repeat(np.arange(len(part)), counts))),
                     pa.array(np.concatenate([np.arange(1, n + 1) for n in counts]), pa.int32()),
                     *(pa.array(np.concatenate(column)) for column in zip(*found))],
                    ["user_id", "rank", "product_id", "score"])
    return recommend


def recommend_products(events: DataFrame, users: DataFrame, products: DataFrame, k: int = 5,
                       model_products: int = 1500) -> DataFrame:
    """``k`` catalog products for each member with an event, none of them bought before.

    ``score`` estimates the chance that a member with these interests buys the product; it never
    rises with ``rank``, which counts from 1. Members who bought nearly everything get what is left.

    The plan keeps the catalog on the driver and, for the ``model_products`` with the most buyers,
    a square matrix; its size doesn't depend on the number of members or events. Other products are
    ranked by popularity.
    -> user_id, rank, product_id, score
    """
    ship_package(events.sparkSession)
    pairs = member_products(events, users)
    buyers = pairs.where("bought").groupBy("product_id").agg(F.count("*").alias("buyers"))
    catalog = products.select("product_id").distinct().join(buyers, "product_id", "left").select(
        "product_id", F.coalesce("buyers", F.lit(0)).alias("buyers")).toPandas().sort_values(
        ["buyers", "product_id"], ascending=[False, True], ignore_index=True)
    places = events.sparkSession.createDataFrame(
        list(zip(catalog["product_id"].tolist(), range(len(catalog)))), "product_id long, place int")
    # Left, since members whose products have all left the catalog get recommendations as well.
    baskets = written(pairs.join(places, "product_id", "left").groupBy("user_id").agg(
        F.collect_list("place").alias("touched"),
        F.collect_list(F.when(F.col("bought"), F.col("place"))).alias("bought")), "member-products")
    known = min(len(catalog), model_products)
    if not known:
        return events.sparkSession.createDataFrame(
            [], "user_id long, rank int, product_id long, score double")
    popularity = catalog["buyers"].to_numpy(float) / max(1, baskets.count())
    touched = np.zeros(known)
    for row in baskets.select(F.explode("touched").alias("i")).where(F.col("i") < known).groupBy(
            "i").agg(F.count("*").alias("n")).collect():
        touched[row.i] = row.n
    chances = (bought_after(baskets, known) + PRIOR_MEMBERS * popularity[:known]) / (
        touched[:, None] + PRIOR_MEMBERS)
    return baskets.mapInArrow(
        _recommend(chances, popularity, catalog["product_id"].to_numpy(np.int64), k),
        "user_id long, rank int, product_id long, score double")
