"""Next-city prediction and user segmentation by travel behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    get,
    isnotnull,
    lit,
    log1p,
    max_by,
    posexplode,
    stddev_pop,
    struct,
)

from waymarts.functions.ordering import recency_order
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.ranking import top_n_per_group
from waymarts.operators.sequences import with_previous_message
from waymarts.sources.scratch import materialize, materialize_with_metrics

# Weight of the global transition prior, as an equivalent number of the user's own stays.
_PRIOR_STAYS = 3.0
# Pseudo-count added to each city's outgoing total, to discount cities with few transitions.
_UNSEEN_MOVES = 10

_TRAVEL_FEATURES = ("messages", "city_count", "total_km", "longest_hop_km")
_CLUSTERING_ATTEMPTS = 5


def predict_next_cities(
    track: DataFrame, cities: Gazetteer, top_n: int = 3
) -> DataFrame:
    """Predict each user's most likely next cities as ``user_id, place, from_city, next_city``.

    The model blends a Markov chain over cities with the user's own stay counts, since people tend
    to revisit places. The chain counts distinct users per transition, so a single very active
    account cannot dominate it. The most visited cities fill any remaining ranks, and the user's
    current city is excluded.
    """
    user_transitions = materialize(
        with_previous_message(cities.geocode(track), ["city"])
        .filter("previous.city IS DISTINCT FROM city")
        .groupBy("user_id", col("previous.city").alias("from_city"), "city")
        .agg(count("*").alias("stays"), F.max(recency_order()).alias("latest"))
    )
    outgoing_total = F.sum("count").over(Window.partitionBy("from_city"))
    transition_scores = materialize(
        user_transitions.filter(isnotnull("from_city"))
        .groupBy("from_city", "city")
        .count()
        .withColumn(
            "score", _PRIOR_STAYS * col("count") / (outgoing_total + _UNSEEN_MOVES)
        )
    )
    visits = user_transitions.selectExpr("city", "1 AS visits").union(
        cities.cities.selectExpr("city", "0")
    )
    popular_cities = (
        visits.groupBy("city").sum("visits").orderBy(desc("sum(visits)"), "city")
    )
    fallback_cities = lit([row.city for row in popular_cities.take(top_n + 1)])

    current_cities = user_transitions.groupBy("user_id").agg(
        max_by("city", "latest").alias("from_city")
    )
    keys = ["user_id", "from_city", "city"]
    user_stays = current_cities.join(
        user_transitions.drop("from_city"), "user_id"
    ).select(*keys, "stays")
    fallback_candidates = current_cities.select(
        "*", posexplode(fallback_cities).alias("index", "city")
    )
    scores = (
        current_cities.join(transition_scores, "from_city")
        .select(*keys, "score")
        .union(user_stays)
        .union(fallback_candidates.select(*keys, 1e-9 / (1 + col("index"))))
        .filter("city <> from_city")
        .groupBy(*keys)
        .agg(F.sum(col("score").cast("decimal(27, 15)")).alias("score"))
    )
    top_cities = top_n_per_group(scores, ["user_id"], [desc("score"), "city"], top_n)
    return top_cities.selectExpr("user_id", "place", "from_city", "city AS next_city")


def cluster_users_by_travel(
    travel_stats: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment users with k-means on their log-transformed, standardised travel features.

    Returns ``user_id, segment, segment_size``, with segments numbered from least to most travelled.
    """
    log_features, metrics = materialize_with_metrics(
        travel_stats.select(
            "user_id", *[log1p(name).alias(name) for name in _TRAVEL_FEATURES]
        ),
        users=count("*"),
        varied=F.min(struct(*_TRAVEL_FEATURES)) < F.max(struct(*_TRAVEL_FEATURES)),
        means=array(*map(avg, _TRAVEL_FEATURES)),
        deviations=array(*map(stddev_pop, _TRAVEL_FEATURES)),
    )
    if not metrics["varied"]:
        return log_features.selectExpr(
            "user_id", "0 AS segment", f"{metrics['users']}L AS segment_size"
        )
    scaled_columns = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(
            _TRAVEL_FEATURES, metrics["means"], metrics["deviations"]
        )
    ]
    features = log_features.select(
        "user_id", array_to_vector(array(*scaled_columns)).alias("features")
    )

    # Poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(k=num_segments, seed=seed + attempt, tol=0.01).fit(features)
        cluster_sizes = model.summary.clusterSizes
        if all(cluster_sizes):
            break
    travel_scores = [centroid[1:].sum() for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(travel_scores)), key=travel_scores.__getitem__)
    segment_by_cluster = [
        sorted_clusters.index(cluster) for cluster in range(len(travel_scores))
    ]
    return model.transform(features).select(
        "user_id",
        get(lit(segment_by_cluster), "prediction").alias("segment"),
        get(lit(cluster_sizes), "prediction").cast("long").alias("segment_size"),
    )
