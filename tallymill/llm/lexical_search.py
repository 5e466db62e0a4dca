"""Top-k retrieval from an inverted index for a DataFrame of queries.

Queries are processed in size-bounded blocks. The index is filtered to the posting lists of a
block's terms, and each shard evaluates all queries in the block with MaxScore. A task carries each
query's score threshold across shards, so pruning improves with the number of shards per task.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import ragged_to_list_array
from tallymill.llm.lexical_index import Index, partition_by_shard, read_shards, tokenize
from tallymill.llm.max_score import find_top_k_documents, kth_largest
from tallymill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    text_column,
    with_text_metrics,
)
from tallymill.llm.texts import Texts
from tallymill.operators.ranking import running_sums, top_per_group
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace, stored

BLOCK_BYTES = 4 << 20


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A score is the sum of weight times impact over the query's distinct terms, and only positive
    scores are returned. Ties are broken by ascending ``doc_id``, nulls last. Null queries and
    queries without an indexed term have no hits. Every row is a separate query, even if its id is
    null or duplicated. Other columns are ignored, and empty input or an empty index returns no
    rows. Each broadcast covers at most ``block_bytes`` of query text plus one query; this setting
    does not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    id_type = index.shards.schema["ids"].dataType.elementType
    query_blocks = _assign_query_blocks(queries, text, block_bytes)
    hits_dir = Workspace(spark, "hits").root
    schema = f"query long, doc_id {id_type.simpleString()}, score long"
    for (block_id,) in query_blocks.select("block").distinct().collect():
        block = query_blocks.filter(F.col("block") == block_id)
        queries_bc = spark.sparkContext.broadcast(
            block.select("query", "terms").collect()
        )
        terms = F.broadcast(block.select(F.explode("terms").alias("term")).distinct())
        term_weights = F.broadcast(index.lexicon.join(terms, "term"))
        shards = partition_by_shard(
            index.shards, index.postings.join(term_weights, "term")
        )
        block_hits = map_batches(
            shards, partial(_search_shards, queries=queries_bc, k=k), schema
        )
        block_hits.write.parquet(hits_dir, mode="append")
        queries_bc.destroy()
    hits = spark.read.schema(schema).parquet(filesystem.escape_glob(hits_dir))
    top_hits = top_per_group(
        hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    return top_hits.join(query_blocks, "query").selectExpr(
        "item_id", "slot AS rank", "doc_id", "score"
    )


def _assign_query_blocks(queries: DataFrame, text: str, block_bytes: int) -> DataFrame:
    """Return each ``item_id`` with a unique ``query`` id, its distinct ``terms`` and ``block``."""

    def tokenize_queries(texts: Texts) -> Columns:
        terms = tokenize(texts)
        return [
            ragged_to_list_array(terms.texts.to_arrow(), terms.offsets),
            np.diff(texts.offsets),
        ]

    texts = queries.select("item_id", text_column(text))
    tokenized = with_text_metrics(
        texts, "text", tokenize_queries, "terms array<binary>, bytes long"
    ).selectExpr(
        "item_id",
        "array_distinct(terms) AS terms",
        "bytes",
        "monotonically_increasing_id() query",
    )
    tokenized = stored(tokenized.filter("size(terms) > 0"), "queries")
    cumulative = running_sums(tokenized, ["query"], {"end": F.col("bytes")})
    return stored(
        cumulative.withColumn("block", F.expr(f"(end - bytes) DIV {block_bytes}")),
        "blocks",
    )


def _search_shards(batches: Batches, queries: Broadcast, k: int) -> Iterator[Columns]:
    top_scores_by_query = defaultdict(lambda: np.ones(k, np.int64))
    for _, doc_ids, pair_max_scores, posting_lists in read_shards(batches):
        hits = []
        for query_id, terms in queries.value:
            query_postings = [
                posting_lists[t] for t in map(bytes, terms) if t in posting_lists
            ]
            top_scores = top_scores_by_query[query_id]
            docs, scores, _ = find_top_k_documents(
                query_postings,
                pair_max_scores,
                len(doc_ids),
                k,
                kth_largest(top_scores, k),
            )
            top_scores_by_query[query_id] = np.sort(
                np.concatenate([top_scores, scores])
            )[-k:]
            hits.append((np.full(len(docs), query_id), docs, scores))
        query_ids, docs, scores = map(np.concatenate, zip(*hits, strict=True))
        yield [query_ids, doc_ids.take(docs), scores]
