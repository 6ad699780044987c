"""Naive Bayes classifier that predicts a series' commodity category from its name and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.dimensions import with_series_attributes
from seriesmart.operators.groups import lookup_join
from seriesmart.sources.files import checkpointed

# Smoothing pseudo-count per feature, split across categories by their overall frequency.
PRIOR_SERIES = 4.0

# Constant feature added to every series so that all categories are scored as candidates.
_ANY_SERIES = "any"


def extract_series_features(staged: DataFrame) -> DataFrame:
    """Extract each series' features into ``traits``: name tokens, and size and spread buckets."""
    magnitude = F.abs("value_gbp_m")
    series_stats = staged.groupBy(F.col("series_name").alias("series_id")).agg(
        F.avg(F.log1p(magnitude)).alias("size"),
        F.stddev_pop(F.log(magnitude)).alias("spread"),
    )
    tokens = F.regexp_extract_all(F.lower("series_id"), F.lit(r"[\p{L}\p{N}]+"), 0)
    bucket_features = F.array(
        F.concat_ws(":", F.lit("size"), F.floor(F.col("size") / 2)),
        F.concat_ws(":", F.lit("spread"), F.floor(F.log2("spread"))),
        F.lit(_ANY_SERIES),
    )
    token_features = F.transform(
        F.array_distinct(tokens), lambda token: F.concat(F.lit("word:"), token)
    )
    return series_stats.select(
        "series_id", F.concat(token_features, bucket_features).alias("traits")
    )


def classify_series(staged: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the ``known_category`` and ``predicted_category`` of every staged series.

    Predictions are leave-one-out: the model is a table of counts, from which each series' own
    contribution is subtracted. A mismatch therefore suggests that the series is mislabelled.
    """
    series = checkpointed(
        with_series_attributes(extract_series_features(staged), attributes).select(
            "series_id", F.col("commodity_category").alias("known_category"), "traits"
        )
    )
    series_features = series.select(
        "series_id", "known_category", F.explode("traits").alias("trait")
    )
    labelled = series.dropna(subset="known_category")
    category = F.col("known_category").alias("category")
    category_sizes = checkpointed(
        labelled.groupBy(category).agg(F.count("*").alias("category_size"))
    )
    labelled_count = category_sizes.agg(F.sum("category_size")).scalar()
    feature_counts = series_features.groupBy("trait", category).agg(
        F.count("*").alias("hits")
    )
    model = checkpointed(
        feature_counts.join(category_sizes, "category")
        .groupBy("trait")
        .agg(
            F.collect_list(F.struct("category", "category_size", "hits")).alias(
                "evidence"
            )
        )
    )

    def leave_one_out(count: Column, includes_self: Column) -> Column:
        return count - includes_self.cast("int")

    matches_label = F.col("known_category").eqNullSafe(F.col("category"))
    evidence = (
        lookup_join(series_features, model, ["trait"], "inner")
        .select("series_id", "known_category", F.inline("evidence"))
        .select(
            "series_id",
            "category",
            leave_one_out(F.col("hits"), matches_label).alias("hits"),
            leave_one_out(F.col("category_size"), matches_label).alias("peers"),
            leave_one_out(labelled_count, F.col("known_category").isNotNull()).alias(
                "others"
            ),
        )
        .filter(F.col("peers") > 0)
    )
    # Log-likelihood relative to a feature unseen in the category, so missing counts contribute 0.
    log_lift = F.log1p(F.col("hits") / F.col("peers") * F.col("others") / PRIOR_SERIES)
    scores = evidence.groupBy("series_id", "category", "peers").agg(
        F.round(F.log("peers") + F.sum(log_lift), 9).alias("score")
    )
    predictions = scores.groupBy("series_id").agg(
        F.max_by("category", F.struct("score", "category")).alias("predicted_category")
    )
    return series.drop("traits").join(predictions, "series_id", "left")
