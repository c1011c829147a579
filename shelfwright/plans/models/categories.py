"""Product category prediction using naive Bayes text classification.

The model is stored as two tables, so neither vocabulary nor categories need to fit on one machine.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    regexp_replace,
    size,
    sqrt,
    struct,
    try_divide,
)

from shelfwright.functions.text import extract_distinct_words
from shelfwright.functions.times import DEFAULT_TRAINING_END, timestamp_ntz_lit
from shelfwright.operators.joins import lookup
from shelfwright.plans.catalog.attributes import with_default_store_values
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet
from shelfwright.sources.shop import Catalog, Shop

# Pseudo-count added to each word, split across categories by their share of all words.
SMOOTHING = 10
# A word is significant if its chi-squared statistic is this many standard deviations above chance.
SIGNIFICANCE_THRESHOLD = 3
# Sum log-likelihoods as decimals so scores and predictions don't depend on summation order.
SCORE_DECIMAL_TYPE = "decimal(8,6)"


def tokenize_products(catalog: Catalog) -> DataFrame:
    """Return each catalog entity's `category` and distinct `words`, with HTML tags stripped."""
    attribute_codes = ["category", "name", "short_description"]
    products = repartition_without_coalescing(
        with_default_store_values(catalog.entities, catalog, attribute_codes),
        "entity_id",
    )
    text = regexp_replace(concat_ws(" ", "name", "short_description"), "<[^<>]*+>", " ")
    return products.select(
        "entity_id",
        "updated_at",
        "category",
        extract_distinct_words(text).alias("words"),
    )


def compute_category_priors(training_set: DataFrame) -> DataFrame:
    """Compute the `prior` (log product count) and `share` of all words for each `category`."""
    total_words = training_set.agg(F.sum(size("words"))).scalar()
    return (
        training_set.groupBy("category")
        .agg(ln(count("*")).alias("prior"), F.sum(size("words")).alias("words"))
        .select("category", "prior", try_divide("words", total_words).alias("share"))
    )


def compute_word_likelihoods(
    training_set: DataFrame, priors: DataFrame, significance: float
) -> DataFrame:
    """Compute the log-likelihood `gain` for each observed (`word`, `category`) pair.

    `telling` flags words that are significant under a chi-squared test. Other words are kept only
    if they occur in a single category. The rest add noise and, as the most frequent words, would
    fan out the scoring join to every category for every product.
    """
    word_count, share = col("uses"), col("share")
    counts = (
        _explode_words(training_set)
        .groupBy("category", "word")
        .agg(count("*").alias("uses"))
    )
    counts = checkpoint(lookup(counts, priors, "category"))
    chi_squared = F.sum(word_count**2 / share) / F.sum(word_count) - F.sum(word_count)
    degrees_of_freedom = count("*") - 1
    stddev = sqrt(2 * greatest(degrees_of_freedom, lit(1)))
    critical_value = priors.agg(degrees_of_freedom + significance * stddev).scalar()
    vocabulary = (
        counts.groupBy("word")
        .agg(chi_squared.alias("chi_squared"), count("*").alias("categories"))
        .withColumn("telling", col("chi_squared") > critical_value)
        .filter(col("telling") | (col("categories") == 1))
    )
    gain = (
        log1p(word_count / (SMOOTHING * share)).cast(SCORE_DECIMAL_TYPE).alias("gain")
    )
    selected_counts = lookup(counts, vocabulary, "word", "inner")
    return selected_counts.select("word", "category", "prior", "telling", gain)


def predict_categories(
    training_set: DataFrame,
    scoring_set: DataFrame,
    significance: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Add a `predicted_category` column to the scoring set.

    Prefer significant words, falling back to other words and then to the most frequent category.
    """

    def argmax_category(*sort_cols: Column | str) -> Column:
        return F.max(struct(*sort_cols, "category"))["category"]

    priors = checkpoint_to_parquet(compute_category_priors(training_set))
    likelihoods = checkpoint_to_parquet(
        compute_word_likelihoods(training_set, priors, significance)
    )
    top_categories = (
        lookup(
            _explode_words(scoring_set).drop("category"), likelihoods, "word", "inner"
        )
        .groupBy("entity_id", "category", "prior", "telling")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("entity_id")
        .agg(argmax_category("telling", col("prior") + col("gain")).alias("best"))
    )
    majority_category = priors.agg(argmax_category("prior")).scalar()
    prediction = coalesce("best", majority_category).alias("predicted_category")
    return scoring_set.join(top_categories, "entity_id", "left").select(
        *scoring_set.columns, prediction
    )


def _explode_words(products: DataFrame) -> DataFrame:
    return products.select("entity_id", "category", explode("words").alias("word"))


def product_category_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = DEFAULT_TRAINING_END,
    significance: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Predict a category for uncategorized or recently updated products.

    Words that occur in multiple categories are excluded unless their chi-squared statistic is more
    than `significance` standard deviations above chance. Pass `-inf` to keep every word.
    """
    products = checkpoint(tokenize_products(Shop(spark, data_dir).catalog))
    is_training = col("category").isNotNull() & (
        col("updated_at") < timestamp_ntz_lit(training_end)
    )
    training_set = products.filter(is_training)
    scoring_set = products.filter(~is_training)
    return predict_categories(training_set, scoring_set, significance).select(
        "entity_id", col("category").alias("listed_category"), "predicted_category"
    )
