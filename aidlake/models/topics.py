"""Topic modelling of project descriptions and aggregation of aid by topic."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from aidlake.models.clustering import fit_clusters
from aidlake.models.texts import tokenize_aids, create_hashing_tf, hash_aid_words
from aidlake.operators.partitioning import skew_join
from aidlake.operators.valuation import sum_amounts_by_aid
from aidlake.schema import AID_KEY, Register
from aidlake.scratch import stage, stage_with_metrics

# Size of the hashed feature space. Together with the number of topics, this bounds the model size.
NUM_FEATURES = 1 << 15

TERMS_PER_TOPIC = 5


def aggregate_aid_by_topic(
    register: Register, topics: int = 16, seed: int = 1
) -> DataFrame:
    """Return the top terms, aid count, total aid element and yearly share per year and topic.

    Aids whose description has no usable words get a null topic, so each year's rows sum to
    that year's total aid.
    """
    share = try_divide(
        "aid_element", F.sum("aid_element").over(Window.partitionBy("anno"))
    )
    return (
        sum_amounts_by_aid(register)
        .join(assign_topics(register.aids, topics, seed), AID_KEY, "left")
        .groupBy("anno", "topic", "terms")
        .agg(count("*").alias("aids"), F.sum("aid_element").alias("aid_element"))
        .withColumn("year_share", share)
    )


def assign_topics(aids: DataFrame, topics: int, seed: int = 1) -> DataFrame:
    """Assign each described aid a topic and its terms using k-means on normalised TF-IDF vectors.

    Descriptions are short and cover one subject, so each aid gets one topic rather than a mixture.
    All rows of an aid are combined into a single document.
    """
    tokenized = tokenize_aids(aids, col("descrizione_progetto")).filter(
        "size(words) > 0"
    )
    tokenized, metrics = stage_with_metrics(
        tokenized, "words", count("*").alias("rows")
    )
    if not metrics["rows"]:
        return tokenized.selectExpr(*AID_KEY, "0 AS topic", "'' AS terms")
    hashed = stage(hash_aid_words(tokenized), "codes")
    tfidf_model = Pipeline(
        stages=[
            create_hashing_tf(NUM_FEATURES, "counts"),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    ).fit(hashed)
    vectors = tfidf_model.transform(hashed).select(*AID_KEY, "features")
    cluster_model = fit_clusters(
        vectors, KMeans(k=topics, seed=seed, maxIter=15, tol=0.02)
    )
    assignments = stage(cluster_model.assign(vectors, "topic"), "topics")
    terms = _get_top_terms(skew_join(tokenized, assignments, AID_KEY), metrics["rows"])
    return assignments.join(terms, "topic")


def _get_top_terms(tokenized: DataFrame, num_rows: int) -> DataFrame:
    """Return the words with the highest TF-IDF weight per topic, using exact word counts."""
    word_counts = tokenized.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    word_counts = stage(word_counts.count(), "uses")
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    weighted = word_counts.withColumn(
        "weight", col("count") * log((num_rows + 1) / doc_frequency)
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("weight"), "word")
    )
    top_terms = weighted.withColumn("place", rank).filter(
        col("place") <= TERMS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return stage(
        top_terms.groupBy("topic").agg(array_join(sorted_terms, ", ").alias("terms")),
        "terms",
    )
