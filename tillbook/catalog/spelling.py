"""Fuzzy matching of mistyped product ids against listed products.

To avoid pairwise comparisons, each id is expanded into deletion keys that it shares with ids at
edit distance 1. Listed ids are counted per key and matched with an equi-join. Each matching pair
shares exactly one key, so summing the counts never double-counts a candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.sources.scratch import materialize

# The join key is (text, edit), where edit is a 1-based substitution position or a sentinel below.
_LISTED_IS_LONGER = -1
_INPUT_IS_LONGER = -2
# Longer strings are hashed so that an id's total key size is not quadratic in its length.
_LONGEST_PLAIN_TEXT = 63


def suggest_ids(landing: DataFrame, products: DataFrame) -> DataFrame:
    """Return the row count, candidate count and smallest candidate for each unlisted product id.

    Candidates are listed ids at Levenshtein distance 1: one insertion, deletion or substitution.
    Transposing adjacent characters counts as two edits.
    """
    listed_ids = products.select("product_id").dropna().distinct()
    sales_by_product = landing.dropna(subset="product_id").groupBy("product_id")
    unlisted_ids = materialize(
        sales_by_product.agg(F.count("*").alias("sale_rows")).join(
            listed_ids, "product_id", "left_anti"
        )
    )
    # Keys are expensive to generate for long ids, so skip ids too long to match any listed id.
    is_within_max_length = (
        F.length("product_id")
        <= listed_ids.agg(F.max(F.length("product_id"))).scalar() + 1
    )
    unlisted_keys = _with_deletion_keys(
        unlisted_ids.filter(is_within_max_length),
        shortened=_INPUT_IS_LONGER,
        whole=_LISTED_IS_LONGER,
    )
    listed_keys = _with_deletion_keys(
        listed_ids, shortened=_LISTED_IS_LONGER, whole=_INPUT_IS_LONGER
    )

    join_keys = ["text", "edit"]
    candidates_per_key = (
        listed_keys.join(unlisted_keys.select(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("ids"), F.min("product_id").alias("smallest"))
    )
    return (
        unlisted_keys.join(candidates_per_key, join_keys)
        .unionByName(unlisted_ids, allowMissingColumns=True)
        .groupBy("product_id", "sale_rows")
        .agg(total("ids").alias("candidates"), F.min("smallest").alias("suggested_id"))
    )


def _with_deletion_keys(ids: DataFrame, shortened: int, whole: int) -> DataFrame:
    """Explode ids into (`text`, `edit`) keys for the full id and each single-character deletion."""
    product_id = F.col("product_id")
    position = F.col("position")
    one = F.lit(1)
    deletion_variant = F.concat(
        F.left(product_id, position - 1), F.substr(product_id, position + 1)
    )
    # Deleting any character in a run of repeats gives the same string, so count only the last.
    is_run_end = product_id.substr(position, one) != product_id.substr(
        position + 1, one
    )
    edits = (
        F.when(position == 0, F.array(F.lit(whole)))
        .when(is_run_end, F.array(position, F.lit(shortened)))
        .otherwise(F.array(position))
    )
    positions = ids.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(product_id)))
    )
    keys = positions.select(
        *ids.columns, deletion_variant.alias("text"), F.explode(edits).alias("edit")
    )
    is_long = F.octet_length("text") > _LONGEST_PLAIN_TEXT
    return keys.withColumn(
        "text", F.when(is_long, F.sha2("text", 256)).otherwise(F.col("text"))
    )
