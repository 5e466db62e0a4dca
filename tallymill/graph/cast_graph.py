"""The bipartite actor-movie representation of the co-star graph, shared by all graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import HotKeys, repeated_joins
from tallymill.runtime.workspace import Workspace


class RoleJoiner(NamedTuple):
    """Functions that join a DataFrame with one row per actor, or per movie, to the roles table."""

    from_actors: Callable[[DataFrame], DataFrame]
    from_movies: Callable[[DataFrame], DataFrame]


class CastGraph:
    """Distinct ``roles(movie_id, actor_id)``, stored once, with their hot keys known.

    A cast of n actors stands for n² links, so links are never listed. Algorithms pass values
    from actors to their movies and back, which costs one row per role.
    """

    def __init__(self, roles: DataFrame):
        self.spark = roles.sparkSession
        distinct_roles = roles.select("movie_id", "actor_id").dropna().distinct()
        self.roles = Workspace(self.spark, "cast-graph").store("roles", distinct_roles)

    def cast_sizes(self) -> DataFrame:
        """Return the number of actors per movie as ``cast_size``."""
        return self.roles.groupBy("movie_id").agg(F.count("*").alias("cast_size"))

    def movie_counts(self) -> DataFrame:
        """Return the number of movies per actor as ``movies``."""
        return self.roles.groupBy("actor_id").agg(F.count("*").alias("movies"))

    def join_movies(
        self, roles: DataFrame, per_movie: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join role-level rows on ``movie_id``, salting hot keys to handle very large casts."""
        return self._hot_movies.join(roles, per_movie, how)

    def join_actors(
        self, roles: DataFrame, per_actor: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join role-level rows on ``actor_id``, salting hot keys to handle high-degree actors."""
        return self._hot_actors.join(roles, per_actor, how)

    def has_huge_casts(self) -> bool:
        """Check whether any cast is too large for a single task."""
        return self._hot_movies.salts is not None

    @contextmanager
    def relay(self) -> Iterator[RoleJoiner]:
        """Prepare the roles for repeated joins in an iterative algorithm and yield a joiner."""
        with (
            repeated_joins(self.roles, self._hot_actors) as from_actors,
            repeated_joins(self.roles, self._hot_movies) as from_movies,
        ):
            yield RoleJoiner(from_actors, from_movies)

    @cached_property
    def _hot_movies(self) -> HotKeys:
        return HotKeys.find(self.roles, "movie_id")

    @cached_property
    def _hot_actors(self) -> HotKeys:
        return HotKeys.find(self.roles, "actor_id")
