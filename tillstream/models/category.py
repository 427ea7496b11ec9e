"""Predict a product's category from its name, brand and price by weighted voting.

Each feature (the full name, each name token, the brand, the price band) votes for the category it
co-occurs with most often. Features with a lower training error rate get a higher weight, so a known
name outweighs a brand that spans categories, and unseen names fall back on their tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    lit,
    log,
    log2,
    struct,
    transform,
    when,
)

from tillstream.functions.logic import all_not_null
from tillstream.functions.money import is_positive
from tillstream.functions.text import tokenize
from tillstream.operators.joins import join_salted, join_summary
from tillstream.operators.ranking import top_per_group

# Every product has this feature, which makes the most frequent category the fallback.
_BIAS_FEATURE = "any"
# Weights are integers so that their sum does not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def train_category_model(transactions: DataFrame) -> DataFrame:
    """Return each feature (`clue`) with its most frequent `category` and its vote `weight`."""
    feature_counts = (
        transactions.filter(all_not_null("product_category"))
        .groupBy(
            _product_attributes().alias("offer"),
            col("product_category").alias("category"),
        )
        .count()
        .select(explode(_extract_features()).alias("clue"), "category", "count")
        .groupBy("clue", "category")
        .agg(F.sum("count").alias("count"))
    )
    # Apply Laplace smoothing so that a feature seen only once is not treated as certain.
    error_rate = (F.sum("count") - F.max("count") + 1) / (F.sum("count") + 2)
    weight = ceil(F.pow(log(error_rate), 2) * _WEIGHT_SCALE)
    return feature_counts.groupBy("clue").agg(
        F.min(struct(-col("count"), "category"))["category"].alias("category"),
        when(col("clue") == _BIAS_FEATURE, 0).otherwise(weight).alias("weight"),
    )


def predict_category(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, scoring each distinct set of product attributes only once."""
    keyed = transactions.withColumn("offer", _product_attributes())
    features = (
        keyed.groupBy("offer").count().withColumn("clue", explode(_extract_features()))
    )
    votes = (
        join_summary(features, model, "clue")
        .groupBy("offer", "count", "category")
        .agg(F.sum("weight").alias("weight"))
    )
    top_votes = top_per_group(votes, ["offer"], [desc("weight"), "category"], 1)
    predictions = top_votes.select(
        "offer", "count", col("category").alias("predicted_category")
    )
    joined = join_salted(
        keyed, predictions, ["offer"], size="count", row_id="transaction_id"
    )
    return joined.drop("offer", "count")


def _product_attributes() -> Column:
    """Build a struct of the model's only inputs: product name, brand and log2 price band."""
    band = when(is_positive("product_price"), floor(log2("product_price")))
    return struct(
        "product_name", "product_brand", band.cast("string").alias("price_band")
    )


def _extract_features() -> Column:
    attribute_features = (
        concat(lit(f"{name}:"), f"offer.{name}")
        for name in ("product_name", "product_brand", "price_band")
    )
    name_tokens = tokenize(coalesce("offer.product_name", lit("")))
    return array_union(
        array_compact(array(lit(_BIAS_FEATURE), *attribute_features)),
        transform(name_tokens, lambda token: concat(lit("word:"), token)),
    )
