"""Test that query results are unchanged when all executor state is lost between steps."""

import pytest

from tallymill.graph.cast_graph import CastGraph
from tallymill.plans import books, costars, sales
from tallymill.runtime.workspace import materialize
from tallymill.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (books.books_published_after, books.BOOKS_PUBLISHED_AFTER_SQL),
        (sales.sales_daily_trend, sales.SALES_DAILY_TREND_SQL),
        (costars.approx_similar_casts, costars.APPROX_SIMILAR_CASTS_SQL),
    ],
    ids=["row numbers", "running sums", "stored steps"],
)
def test_results_are_unchanged_after_executor_loss(spark, odd_dir, losses, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
    assert losses


def test_graph_iteration_recomputes_salted_roles_after_executor_loss(
    spark, odd_dir, losses
):
    graph = CastGraph(read_table(spark, odd_dir, "movie_actors"))
    with graph.relay() as relay:
        initial_loss_count = len(losses)
        cast_sizes = materialize(graph.cast_sizes())
        assert len(losses) > initial_loss_count
        assert_rows(
            relay.from_movies(cast_sizes),
            collect_rows(graph.roles.join(cast_sizes, "movie_id")),
        )
