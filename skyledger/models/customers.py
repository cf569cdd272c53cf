"""Passenger segmentation and destination recommendations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize


def cluster_passengers(
    segments: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster passenger ids with k-means on segment count, spend and business class share."""
    profiles = materialize(
        segments.groupBy("passenger_id").agg(
            F.expr("count(*) AS segments"),
            F.expr("sum(amount) AS spend"),
            F.expr(
                "count_if(fare_conditions = 'Business') / count(*) AS business_share"
            ),
        )
    )
    single_cluster_df = profiles.selectExpr("*", "0 AS cluster_id")
    if profiles.isEmpty():
        return single_cluster_df
    raw_features = F.expr(
        "array(log1p(segments), log1p(greatest(spend, 0)), business_share)"
    )
    features_df = profiles.withColumn("raw", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        features_df
    )
    if not scaler.std.numNonzeros():
        return single_cluster_df
    features_df = scaler.transform(features_df)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).select(*profiles.columns, "cluster_id")


def recommend_destinations(visits: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the airports each passenger has not yet visited, given visits by ``airport_code``.

    Passengers are grouped by base: their most visited airport, with ties going to the least
    popular. Candidates are ranked by popularity among passengers with the same base, then by
    overall popularity. This avoids pairwise passenger comparisons, and the size of each collected
    array is bounded by the number of airports.
    """
    visit_counts = materialize(visits.groupBy("passenger_id", "airport_code").count())
    popularity = visit_counts.groupBy("airport_code").agg(
        F.expr("count(*) AS visitors")
    )
    passengers = materialize(
        lookup_join(visit_counts, popularity, ["airport_code"])
        .groupBy("passenger_id")
        .agg(
            F.expr("min(struct(-count, visitors, airport_code)).airport_code AS base"),
            F.expr("collect_list(struct(airport_code, visitors)) AS seen"),
        )
    )
    base_rankings = (
        passengers.selectExpr("base", "inline(seen)")
        .groupBy("base", "airport_code", "visitors")
        .count()
        .groupBy("base")
        .agg(F.expr(f"{_sorted_airports_expr('-count, -visitors')} AS local"))
    )
    overall_ranking = popularity.selectExpr(_sorted_airports_expr("-visitors")).scalar()
    top_n_expr = f"slice(array_except(local || overall, seen.airport_code), 1, {top_n})"
    return (
        lookup_join(
            passengers, base_rankings.withColumn("overall", overall_ranking), ["base"]
        )
        .selectExpr(
            "passenger_id", f"posexplode({top_n_expr}) AS (position, airport_code)"
        )
        .selectExpr("passenger_id", "position + 1 AS suggestion_rank", "airport_code")
    )


def _sorted_airports_expr(order_by: str) -> str:
    return f"sort_array(collect_list(struct({order_by}, airport_code))).airport_code"
