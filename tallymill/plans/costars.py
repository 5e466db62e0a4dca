"""Queries on the co-star graph built from ``movie_actors``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.graph.cast_graph import CastGraph
from tallymill.graph.communities import communities
from tallymill.graph.components import components
from tallymill.graph.distance import distances
from tallymill.graph.influence import influence
from tallymill.graph.overlap import repeated_costars, similar_casts
from tallymill.graph.recommendations import recommend_actors
from tallymill.sources.tables import read_table, read_tables

_ROLES = """
SELECT DISTINCT movie_id, actor_id FROM movie_actors
WHERE movie_id IS NOT NULL AND actor_id IS NOT NULL
"""
_LINKS = f"""
SELECT DISTINCT a.actor_id, b.actor_id AS costar_id
FROM ({_ROLES}) a JOIN ({_ROLES}) b USING (movie_id)
"""


def _load_cast_graph(spark: SparkSession, data_dir: str) -> CastGraph:
    return CastGraph(read_table(spark, data_dir, "movie_actors"))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of actors who share at least two movies."""
    return repeated_costars(_load_cast_graph(spark, data_dir))


COSTAR_PAIRS_SQL = f"""
WITH roles AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS movies FROM ({_ROLES}))
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_movies,
       count(*) / (a.movies + b.movies - count(*)) AS overlap
FROM roles a JOIN roles b ON a.movie_id = b.movie_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.movies, b.movies HAVING count(*) >= 2
"""


def approx_similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs whose casts have high Jaccard similarity. The search is exact."""
    return similar_casts(_load_cast_graph(spark, data_dir))


APPROX_SIMILAR_CASTS_SQL = f"""
WITH roles AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM ({_ROLES}) QUALIFY size >= 3
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM roles a JOIN roles b ON a.actor_id = b.actor_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the co-star graph."""
    return components(_load_cast_graph(spark, data_dir))


COSTAR_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS}), labels(actor_id, component_id) USING KEY (actor_id) AS (
    SELECT DISTINCT actor_id, actor_id FROM links
    UNION ALL
    SELECT costar_id, min(changed.component_id)
    FROM labels changed JOIN links USING (actor_id)
    JOIN recurring.labels known ON known.actor_id = costar_id
    WHERE changed.component_id < known.component_id GROUP BY costar_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's shortest-path distance from the actor with the most movies."""
    return distances(_load_cast_graph(spark, data_dir))


COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE links AS ({_LINKS}), busiest AS (
    SELECT actor_id FROM ({_ROLES}) GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1
), reached(actor_id, hops, via_id) USING KEY (actor_id) AS (
    SELECT actor_id, 0, NULL::BIGINT FROM busiest
    UNION ALL
    SELECT costar_id, hops + 1, min(actor_id) FROM reached JOIN links USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY costar_id, hops
)
SELECT actor_id, (FROM busiest) AS source_id, hops, via_id
FROM (SELECT DISTINCT actor_id FROM links) LEFT JOIN reached USING (actor_id)
"""


def costar_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return influence(_load_cast_graph(spark, data_dir))


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of actors who mostly work with each other."""
    return communities(_load_cast_graph(spark, data_dir))


def cast_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional actors for each movie."""
    return recommend_actors(
        *read_tables(spark, data_dir, "movie_actors", "movies", "actors")
    )
