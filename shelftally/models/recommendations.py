"""Recommend products that a shop has not sold yet but similar shops have.

Similarity is based on area and product type mix. A product's score is the shop's expected unit
sales: the shop's units in the product's category (its type, stored as `shelf`), times the product's
share of that category in the shop's area. Both are smoothed towards the global figures, so shops
and areas with little data still get reasonable recommendations.

All shops share one product ranking per area and category. A shop's top `n` unsold products in a
category are therefore among the first `n + (products it sold in the category)` of that ranking,
which gives the exact top `n` without a cross join of shops and products. In categories where a shop
has no sales, it gets the cold-start scores for its area, so one extra ranking per area covers all
of them, regardless of the number of categories.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelftally.analyses.products import top_item_type
from shelftally.analyses.sales import units_by
from shelftally.functions import geo
from shelftally.operators.joins import join_lookup, join_summary, union_all
from shelftally.operators.ranking import (
    highest,
    ranked_top_n,
    with_rank,
    with_running_totals,
)
from shelftally.operators.sequences import explode_range
from shelftally.sinks.scratch import materialize

SHOP_PRODUCT_KEYS = ["shop_id", "product_id"]

# Pseudo-count added to each shop's units, split across categories in proportion to global sales.
_SHOP_PRIOR_UNITS = 20
# Weight of an area's unit sales relative to global unit sales.
_LOCAL_WEIGHT = 50


@dataclass(frozen=True)
class Recommender:
    """A recommender based on units `sold` per shop, product and area, and `products` with their categories."""

    sold: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame) -> "Recommender":
        """Fit the model on purchases with a non-null shop and product."""
        sales = purchases.filter(
            col("shop_id").isNotNull() & col("product_id").isNotNull()
        )
        products = _categorize_products(sales)
        sold = units_by(
            sales.withColumn("area", geo.area()), [*SHOP_PRODUCT_KEYS, "area"]
        )
        return cls(
            materialize(join_summary(sold, products, ["product_id"], "world_units")),
            products,
        )

    def recommend(self, n: int = 10) -> DataFrame:
        """Return each shop's top `n` products among those sold only by other shops, with `rank` and `score`."""
        rankings = materialize(self._area_charts())
        shops = materialize(self._shops())
        totals = self.sold.groupBy("shop_id", "shelf").agg(
            F.sum("units").alias("units"), count("*").alias("known")
        )
        totals = join_summary(
            totals, shops.toDF("shop_id", "area", "rows"), ["shop_id"], weight="rows"
        )
        category_candidates = join_lookup(
            _explode_candidate_ranks(totals, n), rankings, ["area", "shelf", "place"]
        )

        base_scores = rankings.select("area", "product_id", "base_score")
        base_scores = with_rank(
            base_scores, highest("base_score", "product_id"), ["area"], "place"
        )
        cold_start_candidates = join_lookup(
            _explode_candidate_ranks(shops, n), base_scores, ["area", "place"]
        )
        score = col("base_score") + zeroifnull(col("units") * col("share"))
        return self._best_unsold(
            union_all([category_candidates, cold_start_candidates]), score, n
        )

    def best_sellers(self, n: int = 10) -> DataFrame:
        """Return the popularity baseline: each shop's top `n` unsold products by global unit sales."""
        ranks = with_rank(
            self.products, highest("world_units", "product_id"), name="place"
        )
        candidates = join_lookup(
            _explode_candidate_ranks(units_by(self.sold, ["shop_id"], "known"), n),
            ranks,
            ["place"],
        )
        return self._best_unsold(candidates, col("world_units").cast("double"), n)

    def hits(
        self, recommendations: DataFrame, holdout: DataFrame, n: int = 10
    ) -> DataFrame:
        """Return one row counting the model and baseline recommendations that the shops sold in `holdout`."""
        combined = union_all(
            [recommendations.withColumn("is_model", lit(True)), self.best_sellers(n)]
        )
        hits = combined.join(
            holdout.select(SHOP_PRODUCT_KEYS).distinct(), SHOP_PRODUCT_KEYS
        ).agg(
            count("is_model").alias("model_hits"),
            count_if(col("is_model").isNull()).alias("baseline_hits"),
        )
        return hits.withColumn("hit_ratio", try_divide("model_hits", "baseline_hits"))

    def _shops(self) -> DataFrame:
        """Return each shop's main `area` and an upper bound on its distinct products sold (`known`)."""
        areas = [
            struct(_sum_units_if(col("area") == name), lit(name).alias("name"))
            for name in geo.AREAS
        ]
        return self.sold.groupBy("shop_id").agg(
            greatest(*areas)["name"].alias("area"), count("*").alias("known")
        )

    def _area_charts(self) -> DataFrame:
        """Return each product's rank (`place`), smoothed `share` and `base_score` per area and category."""
        product_cols = ["product_id", "shelf", "world_units"]
        area_sales = (
            self.sold.groupBy(product_cols)
            .agg(
                *[_sum_units_if(col("area") == name).alias(name) for name in geo.AREAS]
            )
            .unpivot(product_cols, list(geo.AREAS), "area", "units")
            .withColumn("appeal", col("units") * _LOCAL_WEIGHT + col("world_units"))
        )
        measures = {"place": lit(1), "held": col("appeal"), "world": col("world_units")}
        rankings = with_running_totals(
            area_sales, highest("appeal", "product_id"), ["area", "shelf"], **measures
        )
        share = col("appeal") / col("held_total")
        prior_units = (
            _SHOP_PRIOR_UNITS
            * col("world_total")
            / self.products.agg(F.sum("world_units")).scalar()
        )
        scores = share.alias("share"), (prior_units * share).alias("base_score")
        return rankings.select("area", "shelf", "place", "product_id", *scores)

    def _best_unsold(self, candidates: DataFrame, score: Column, n: int) -> DataFrame:
        scored = candidates.groupBy(SHOP_PRODUCT_KEYS).agg(F.max(score).alias("score"))
        unsold = scored.join(self.sold, SHOP_PRODUCT_KEYS, "left_anti")
        ranked = ranked_top_n(unsold, highest("score", "product_id"), n, ["shop_id"])
        return ranked.select("shop_id", "rank", "product_id", "score")


def _sum_units_if(condition: Column) -> Column:
    return F.sum(when(condition, col("units")).otherwise(0))


def _explode_candidate_ranks(shops: DataFrame, n: int) -> DataFrame:
    return explode_range(shops, lit(1), col("known") + n, "place")


def _categorize_products(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent type (`shelf`) and global unit sales (`world_units`)."""
    return materialize(
        units_by(sales, ["product_id", "item_type"])
        .groupBy("product_id")
        .agg(
            coalesce(top_item_type(), lit("")).alias("shelf"),
            F.sum("units").alias("world_units"),
        )
    )
