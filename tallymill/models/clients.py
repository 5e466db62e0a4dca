"""Rank client IP addresses by anomaly score.

The model is unsupervised. Most clients are normal, so the median and spread of each feature across
all clients give a baseline that is robust to a small number of bots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import time_bucket
from tallymill.operators.joins import skew_safe_join
from tallymill.operators.ranking import number_rows
from tallymill.runtime.workspace import materialize

WRITE_METHODS = ["POST", "PUT", "PATCH", "DELETE"]
# Smoothing pseudo-count: means are computed as if the client had sent this many extra normal
# requests, so that a single mistyped URL does not flag it as a scanner.
PRIOR_REQUESTS = 10
# Features are measured in standard deviations above the median; the score is their L2 norm.
SUSPICIOUS_SCORE = 5.0
TRAIT_THRESHOLD = 3.0
_Z_SCORE_P90 = 1.2816


def client_activity(traffic: DataFrame) -> DataFrame:
    """Aggregate requests, peak rate, errors, writes, distinct URLs and URL rarity per IP."""
    with_ip = traffic.dropna(subset=["ip"])
    return (
        _request_rate_stats(with_ip)
        .join(_url_stats(with_ip), "ip", "left")
        .fillna(0, subset=["distinct_urls"])
    )


def score_clients(traffic: DataFrame) -> DataFrame:
    """Return each IP's anomaly ``score``, rank (``slot``, most suspicious first) and label.

    ``behaviour`` is 'scanner' (high client error rate), 'crawler' (requests rare URLs, with few
    repeats), 'unusual' (anomalous in another way) or 'normal'. Total request volume is not a
    feature, so a gateway shared by many users does not top the ranking.
    """
    clients = materialize(client_activity(traffic))
    z_scores = _robust_z_scores(clients)
    has_few_repeats = 2 * F.col("distinct_urls") >= F.col("requests")
    behaviour = (
        F.when(F.col("score") < SUSPICIOUS_SCORE, "normal")
        .when(z_scores["errors"] >= TRAIT_THRESHOLD, "scanner")
        .when((z_scores["rarity"] >= TRAIT_THRESHOLD) & has_few_repeats, "crawler")
        .otherwise("unusual")
    )
    scored = clients.withColumn(
        "score", F.sqrt(sum(z * z for z in z_scores.values()))
    ).select(
        "ip",
        "score",
        behaviour.alias("behaviour"),
        "requests",
        "peak_per_minute",
        "distinct_urls",
        (F.col("client_errors") / F.col("requests")).alias("error_share"),
        (F.col("writes") / F.col("requests")).alias("write_share"),
    )
    return number_rows(scored, [F.desc("score"), "ip"], "slot").select(
        "slot", *scored.columns
    )


def _request_rate_stats(traffic: DataFrame) -> DataFrame:
    timestamped_requests = F.when(F.isnotnull("minute"), F.col("requests")).otherwise(0)
    return (
        traffic.groupBy("ip", time_bucket(F.col("ts"), 1).alias("minute"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("response_code").between(400, 499)).alias("client_errors"),
            F.count_if(F.col("method").isin(WRITE_METHODS)).alias("writes"),
        )
        .groupBy("ip")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "client_errors", "writes")
            ),
            F.max(timestamped_requests).alias("peak_per_minute"),
        )
    )


def _url_stats(traffic: DataFrame) -> DataFrame:
    """Compute the distinct URL count and mean request rarity per IP.

    A request's rarity is the negative log of the number of distinct clients that requested its URL.
    """
    visits = materialize(traffic.dropna(subset=["url"]).groupBy("ip", "url").count())
    # Cast to decimal so that sums are independent of row order.
    rarity = (-F.log(F.count("*"))).cast("decimal(6,4)")
    url_rarity = visits.groupBy("url").agg(rarity.alias("rarity"))
    mean_rarity = F.sum(F.col("rarity") * F.col("count")).cast("double") / F.sum(
        "count"
    )
    per_client = skew_safe_join(visits, url_rarity, "url").groupBy("ip")
    return per_client.agg(
        F.count("*").alias("distinct_urls"), mean_rarity.alias("rarity")
    )


def _robust_z_scores(clients: DataFrame) -> dict[str, Column]:
    """Return each feature's robust z-score relative to the median, floored at zero."""
    (median_rarity,) = clients.agg(F.percentile_approx("rarity", 0.5)).first()
    centred_rarity = F.coalesce(F.col("rarity") - F.lit(median_rarity), F.lit(0.0))
    smoothed_requests = F.col("requests") + PRIOR_REQUESTS
    # Each feature has a minimum spread, to handle populations with near-zero variance.
    features = {
        "peak": (F.log1p("peak_per_minute"), 0.25),
        "rarity": (centred_rarity * F.col("requests") / smoothed_requests, 0.25),
        "errors": (F.col("client_errors") / smoothed_requests, 0.05),
        # Legitimate programs can be write-heavy, so writes must not outweigh the other features.
        "writes": (F.col("writes") / smoothed_requests, 0.2),
    }
    quantiles = clients.agg(
        *(F.percentile_approx(value, [0.5, 0.9]) for value, _ in features.values())
    ).first()
    z_scores = {}
    for (name, (value, min_spread)), feature_quantiles in zip(
        features.items(), quantiles, strict=True
    ):
        median, p90 = feature_quantiles or (0.0, 0.0)
        spread = max((p90 - median) / _Z_SCORE_P90, min_spread)
        z_scores[name] = F.greatest((value - median) / spread, F.lit(0.0))
    return z_scores
