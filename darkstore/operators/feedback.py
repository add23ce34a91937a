"""Review analyses: sentiment mixes, ratings by delivery status, segment and area.

Reviews meet deliveries and customers through pre-aggregated sides (one row per
order or customer with counts and sums), which reproduces joined-row semantics
exactly - an order reviewed twice counts twice - without fanning rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio, pct

RATING = "decimal(5,2)"
AVG = "decimal(14,2)"


def sentiment_by_delivery_status(feedback: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Joined reviews per (delivery status, sentiment) and their share within the status."""
    reviews = feedback.groupBy("order_id", "sentiment").agg(F.count(F.lit(1)).alias("f_rows"))
    statuses = deliveries.groupBy("order_id", "delivery_status").agg(F.count(F.lit(1)).alias("d_rows"))
    grouped = (reviews.join(statuses, "order_id")
               .groupBy("delivery_status", "sentiment")
               .agg(F.sum(F.col("f_rows") * F.col("d_rows")).alias("feedback_count")))
    within = F.sum("feedback_count").over(Window.partitionBy("delivery_status"))
    return (grouped.withColumn("pct_within_status", pct("feedback_count", within))
            .orderBy("delivery_status", "sentiment"))


SENTIMENT_BY_DELIVERY_STATUS_SQL = """
WITH g AS (SELECT d.delivery_status, f.sentiment, COUNT(*) AS feedback_count
           FROM feedback f JOIN deliveries d ON f.order_id = d.order_id GROUP BY 1, 2),
i AS (SELECT *, CAST(feedback_count AS HUGEINT) * 10000 AS x,
             SUM(feedback_count) OVER (PARTITION BY delivery_status) AS d FROM g)
SELECT delivery_status, sentiment, feedback_count,
       CAST(CAST(((2 * x + d) // (2 * d)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_within_status
FROM i
"""


def rating_by_delivery_status(deliveries: DataFrame, feedback: DataFrame) -> DataFrame:
    """Mean delay and mean rating over joined (delivery, review) rows per status."""
    reviews = (feedback.groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("f_rows"), F.sum("rating").alias("r_sum"),
                    F.count("rating").alias("r_cnt")))
    delay = F.col("delivery_time_minutes")
    grouped = (deliveries.select("order_id", "delivery_status", "delivery_time_minutes")
               .join(reviews, "order_id")
               .groupBy("delivery_status")
               .agg(F.sum(delay * F.col("f_rows")).alias("d_sum"),
                    F.sum(F.when(delay.isNotNull(), F.col("f_rows"))).alias("d_cnt"),
                    F.sum("r_sum").alias("r_sum"), F.sum("r_cnt").alias("r_cnt")))
    return (grouped.select("delivery_status",
                           exact_ratio("d_sum", "d_cnt", dtype=AVG).alias("avg_delivery_time"),
                           exact_ratio("r_sum", "r_cnt", dtype=RATING).alias("avg_rating"))
            .orderBy(F.asc("avg_delivery_time"), F.asc("delivery_status")))


RATING_BY_DELIVERY_STATUS_SQL = """
WITH g AS (SELECT d.delivery_status, SUM(d.delivery_time_minutes) AS ds, COUNT(d.delivery_time_minutes) AS dn,
                  SUM(f.rating) AS rs, COUNT(f.rating) AS rn
           FROM deliveries d JOIN feedback f ON d.order_id = f.order_id GROUP BY 1)
SELECT delivery_status,
       CAST(CAST(CASE WHEN ds < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(ds AS HUGEINT)) * 100 + dn) // NULLIF(2 * dn, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delivery_time,
       CAST(CAST(((2 * CAST(rs AS HUGEINT) * 100 + rn) // NULLIF(2 * rn, 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS avg_rating
FROM g
"""


def sentiment_by_feedback_category(feedback: DataFrame) -> DataFrame:
    """Reviews per (feedback category, sentiment) and their share within the category."""
    grouped = feedback.groupBy("feedback_category", "sentiment").agg(F.count(F.lit(1)).alias("feedback_count"))
    within = F.sum("feedback_count").over(Window.partitionBy("feedback_category"))
    return (grouped.withColumn("pct_within_category", pct("feedback_count", within))
            .orderBy("feedback_category", "sentiment"))


SENTIMENT_BY_FEEDBACK_CATEGORY_SQL = """
WITH g AS (SELECT feedback_category, sentiment, COUNT(*) AS feedback_count FROM feedback GROUP BY 1, 2),
i AS (SELECT *, CAST(feedback_count AS HUGEINT) * 10000 AS x,
             SUM(feedback_count) OVER (PARTITION BY feedback_category) AS d FROM g)
SELECT feedback_category, sentiment, feedback_count,
       CAST(CAST(((2 * x + d) // (2 * d)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_within_category
FROM i
"""


def _ratings_by(feedback: DataFrame, customers: DataFrame, key: str) -> DataFrame:
    """Joined-row review counts and rating sums per customer attribute ``key``."""
    per_customer = (feedback.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("r_sum"),
                         F.count("rating").alias("r_cnt")))
    return (per_customer.join(customers.select("customer_id", key), "customer_id")
            .groupBy(key)
            .agg(F.sum("rows").alias("feedback_count"), F.sum("r_sum").alias("r_sum"),
                 F.sum("r_cnt").alias("r_cnt"))
            .withColumn("avg_rating", exact_ratio("r_sum", "r_cnt", dtype=RATING)))


def rating_by_segment(feedback: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean rating and review count per stored customer segment, best rated first."""
    return (_ratings_by(feedback, customers, "customer_segment")
            .select("customer_segment", "avg_rating", "feedback_count")
            .orderBy(F.desc("avg_rating"), F.asc("customer_segment")))


RATING_BY_SEGMENT_SQL = """
WITH g AS (SELECT c.customer_segment, COUNT(*) AS feedback_count, SUM(f.rating) AS rs, COUNT(f.rating) AS rn
           FROM feedback f JOIN customers c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT customer_segment,
       CAST(CAST(((2 * CAST(rs AS HUGEINT) * 100 + rn) // NULLIF(2 * rn, 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS avg_rating,
       feedback_count
FROM g
"""


def top_areas_by_rating(feedback: DataFrame, customers: DataFrame, min_count: int = 10,
                        n: int = 10) -> DataFrame:
    """Best rounded mean rating among areas with at least min_count joined reviews."""
    return (_ratings_by(feedback, customers, "area")
            .where(F.col("feedback_count") >= min_count)
            .select("area", "avg_rating", "feedback_count")
            .orderBy(F.desc_nulls_last("avg_rating"), F.asc("area"))
            .limit(n))


_AREA_RATINGS_SQL = """
WITH g AS (SELECT c.area, COUNT(*) AS feedback_count, SUM(f.rating) AS rs, COUNT(f.rating) AS rn
           FROM feedback f JOIN customers c ON f.customer_id = c.customer_id GROUP BY 1),
r AS (SELECT area,
             CAST(CAST(((2 * CAST(rs AS HUGEINT) * 100 + rn) // NULLIF(2 * rn, 0)) AS DECIMAL(20,0)) * 0.01
                  AS DECIMAL(5,2)) AS avg_rating,
             feedback_count FROM g)
"""

TOP_AREAS_BY_RATING_SQL = _AREA_RATINGS_SQL + """
SELECT * FROM r WHERE feedback_count >= 10 ORDER BY avg_rating DESC NULLS LAST, area ASC NULLS FIRST LIMIT 10
"""


def low_sample_ratings(feedback: DataFrame, customers: DataFrame, min_count: int = 10) -> DataFrame:
    """The areas the best-rated ranking leaves out for having fewer than min_count reviews."""
    return (_ratings_by(feedback, customers, "area")
            .where(F.col("feedback_count") < min_count)
            .select("area", "avg_rating", "feedback_count")
            .orderBy(F.asc("feedback_count"), F.asc("area")))


LOW_SAMPLE_RATINGS_SQL = _AREA_RATINGS_SQL + """
SELECT * FROM r WHERE feedback_count < 10
"""


def delay_rating_correlation(deliveries: DataFrame, feedback: DataFrame) -> DataFrame:
    """Pearson and rank correlation of delivery delay and review rating, overall and per feedback category.

    Both are figures of how often each pair of delay and rating occurs, and there are only as
    many pairs as distinct minutes times ratings. So reviews are counted once, and ranks and
    sums come from the counts. Equal values share their mean rank. All sums are exact
    integers, so equal shifts of all delays change nothing.
    """
    delays = deliveries.select("order_id", F.col("delivery_time_minutes").alias("delay")).where("delay is not null").distinct()
    reviews = (feedback.select("feedback_id", "order_id", "feedback_category", "rating").where("rating is not null")
               .dropDuplicates(["feedback_id"]))
    counts = reviews.join(delays, "order_id").groupBy("feedback_category", "delay", "rating").agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(F.array(F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("feedback_category")),
                               F.struct(F.lit("category").alias("level"), "feedback_category"))).alias("of")
    row = ["level", "feedback_category"]
    counts = (counts.select(levels, "delay", "rating", "n").groupBy("of", "delay", "rating").agg(F.sum("n").alias("n"))
              .select("of.*", "delay", "rating", "n"))
    whole = F.sum("n").over(Window.partitionBy(*row))

    def rank(value: str):
        """Twice the mean rank, less twice the mean of all ranks: below minus above."""
        upward = Window.partitionBy(*row).orderBy(value).rangeBetween(Window.unboundedPreceding, 0)
        own = F.sum("n").over(Window.partitionBy(*row, value))
        return 2 * F.sum("n").over(upward) - own - whole

    ranked = counts.select(*row, "n", "delay", "rating", rank("delay").alias("delay_rank"), rank("rating").alias("rating_rank"))

    def total(*factors: str):
        product = F.col("n").cast("decimal(38,0)")
        for factor in factors:
            product = (product * F.col(factor)).cast("decimal(38,0)")
        return F.sum(product).cast("decimal(38,0)")

    def correlation(x: str, y: str):
        def spread(a: str, b: str):
            return (total() * total(a, b) - total(a) * total(b)).cast("double")
        # Null where all delays or all ratings are equal.
        scale = F.sqrt(spread(x, x)) * F.sqrt(spread(y, y))
        return F.when(scale > 0, spread(x, y) / scale)

    def rank_correlation():
        """Ranks are centred already."""
        scale = F.sqrt(total("delay_rank", "delay_rank").cast("double")) * F.sqrt(total("rating_rank", "rating_rank").cast("double"))
        return F.when(scale > 0, total("delay_rank", "rating_rank").cast("double") / scale)

    return ranked.groupBy(*row).agg(F.sum("n").alias("pairs"), correlation("delay", "rating").alias("pearson"),
                                    rank_correlation().alias("spearman"))


DELAY_RATING_CORRELATION_SQL = """
WITH p AS (SELECT f.feedback_category, d.delivery_time_minutes AS x, f.rating AS y
           FROM (SELECT DISTINCT * FROM feedback) f JOIN (SELECT DISTINCT * FROM deliveries) d USING (order_id)
           WHERE x IS NOT NULL AND y IS NOT NULL),
l AS (SELECT 'all' AS level, NULL AS feedback_category, x, y FROM p UNION ALL SELECT 'category', * FROM p),
r AS (SELECT *, RANK() OVER (PARTITION BY level, feedback_category ORDER BY x)
                + (COUNT(*) OVER (PARTITION BY level, feedback_category, x) - 1) / 2.0 AS rx,
             RANK() OVER (PARTITION BY level, feedback_category ORDER BY y)
                + (COUNT(*) OVER (PARTITION BY level, feedback_category, y) - 1) / 2.0 AS ry FROM l)
SELECT level, feedback_category, COUNT(*) AS pairs,
       CASE WHEN COUNT(DISTINCT x) > 1 AND COUNT(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
       CASE WHEN COUNT(DISTINCT x) > 1 AND COUNT(DISTINCT y) > 1 THEN corr(rx, ry) END AS spearman
FROM r GROUP BY 1, 2
"""
