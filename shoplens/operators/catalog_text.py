"""Products with similar catalog texts, for products that nobody has looked at yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.dimensions import UPSERT_PRODUCTS_SQL, current_versions
from shoplens.operators.ranking import DEFAULT_TOP_K, top_k_per_key
from shoplens.session import ensure_checkpoint_dir

TEXT_FIELDS = ("name", "description", "category", "brand")
_TERM = r"[\p{L}\p{M}\p{N}]+"
# The products that share a term are paired in blocks of about this many.
BLOCK_PRODUCTS = 500


def term_weights(products: DataFrame) -> DataFrame:
    """(product_id, term, weight): how much each term says about a product.

    Terms are runs of letters, marks and numbers in lower case.  A term weighs more the more
    often the product uses it and the fewer products do; terms of every product are left out.
    The squares of a product's weights add up to 1.
    """
    found = [F.transform(F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(_TERM), F.lit(0)), F.lower)
             for c in TEXT_FIELDS]
    used = (products.select("product_id", F.explode(F.concat(*found)).alias("term"))
            .groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("times")))
    total = products.select(F.count(F.lit(1))).scalar()
    holders = used.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log((total + 1) / (F.col("holders") + 1))
    weighted = (used.join(holders, "term").where(F.col("holders") < total)
                .select("product_id", "term", (F.col("times") * rarity).alias("weight")))
    lengths = weighted.groupBy("product_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, "product_id").select("product_id", "term", (F.col("weight") / F.col("length")).alias("weight"))


def similar_items_by_text(products: DataFrame, k: int = DEFAULT_TOP_K, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every product the ``k`` others with the most similar texts: (product_id, rank, similar_product, similarity).

    The similarity is the cosine of the term weights, rounded to six decimals; products that
    share no telling term are not listed.  Ties go to the smaller ID.

    Only products that share a term meet.  The products of a frequent term are cut into blocks,
    and each pair of blocks meets under a key of its own, so one term is spread over many tasks.
    """
    ensure_checkpoint_dir(products.sparkSession)
    weights = term_weights(current_versions(products, "product_id", "updated_at")).checkpoint()
    blocks = F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks")
    # A term of a single product pairs nothing.
    shared = weights.groupBy("term").agg(blocks, F.count(F.lit(1)).alias("holders")).where("holders > 1").drop("holders")
    sized = weights.join(shared, "term")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = sized.select("term", F.col("product_id").alias("low"), F.col("weight").alias("a"), own.alias("row"), every.alias("column"))
    right = sized.select("term", F.col("product_id").alias("high"), F.col("weight").alias("b"), own.alias("column"), every.alias("row"))
    # Many pairs come from few rows.  With a fixed number of partitions their small size doesn't merge the tasks.
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(tasks, "term", "row", "column") for side in (left, right))
    pairs = (left.join(right, ["term", "row", "column"]).where("low < high").groupBy("low", "high")
             .agg(F.round(F.sum(F.col("a") * F.col("b")), 6).alias("similarity")).where("similarity > 0"))
    both = F.explode(F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("similar_product")),
                             F.struct(F.col("high").alias("product_id"), F.col("low").alias("similar_product"))))
    listed = pairs.select(both.alias("pair"), "similarity").select("pair.*", "similarity")
    best = top_k_per_key(listed, ["product_id"], [F.desc("similarity"), F.asc("similar_product")], k)
    return best.select("product_id", "rank", "similar_product", "similarity")


# -- SQL statement of the same result, for checking the job --------------------------------

SIMILAR_ITEMS_BY_TEXT_SQL = rf"""
WITH p AS ({UPSERT_PRODUCTS_SQL}),
words AS (
  SELECT product_id, lower(unnest(regexp_extract_all(
           concat_ws('|', name, description, category, brand), '[\p{{L}}\p{{M}}\p{{N}}]+'))) AS term FROM p),
used AS (SELECT product_id, term, count(*) AS times FROM words GROUP BY ALL),
weighted AS (
  SELECT product_id, term,
         times * ln(((SELECT count(*) FROM p) + 1)::DOUBLE / (count(*) OVER (PARTITION BY term) + 1)) AS weight FROM used),
lengths AS (SELECT product_id, sqrt(sum(weight * weight)) AS length FROM weighted GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_product, sum(a.weight * b.weight) AS product
  FROM weighted a JOIN weighted b ON a.term = b.term AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (
  SELECT product_id, similar_product, round(product / (a.length * b.length), 6) AS similarity
  FROM pairs JOIN lengths a USING (product_id) JOIN lengths b ON b.product_id = similar_product
  WHERE a.length > 0 AND b.length > 0)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product) AS INTEGER) AS rank,
       similar_product, similarity
FROM scored WHERE similarity > 0 QUALIFY rank <= 10
"""
