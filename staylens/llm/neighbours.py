"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard and merging the results.

Rows are hash-partitioned into shards by id and vector, so shard size is bounded regardless of how the vectors
are distributed. Every query block is searched against every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from staylens.llm.buffers import (
    to_list_array,
    sizes_to_offsets,
    ragged_indices,
    find_run_starts,
)
from staylens.llm.hnsw import HnswGraph

_INDEX_SCHEMA = "dimension int, shard int, degree int, node int, ids array<bigint>, vector {vector}, neighbours array<int>"
_QUERY_BATCH_SIZE = 512


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam_width: int = 96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a sharded HNSW index. Materialize the result, for example as Parquet, before searching it.

    The index has one row per ``dimension``, ``shard`` and ``node``, holding the original ``vector``, the sorted
    ``ids`` of the rows with that vector, and its ``neighbours`` as a flat array, bottom layer first.
    Rows are skipped if their id is null, or if their vector is null, zero, or has a null or non-finite
    component. Duplicate rows are indexed once, and other columns are ignored.
    """
    if degree < 2 or beam_width < degree or shard_size < 1:
        raise ValueError("need degree >= 2, beam_width >= degree and shard_size >= 1")
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    schema = _INDEX_SCHEMA.format(
        vector=valid_vectors.schema["vector"].dataType.simpleString()
    )
    return (
        valid_vectors.withColumn("shard", _hash_bucket(num_shards))
        .repartitionById(num_shards, "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(
            lambda shard: _build_shard_index(shard, degree, beam_width), schema
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    block_size: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``id_col`` and ``score``.

    A query never matches its own id. The score is the double-precision cosine similarity of the original vectors,
    with ties broken by ascending id. Queries that :func:`build_index` would skip return no rows, and only vectors
    of the same dimension are compared. Rows or queries that share an id are deduplicated, keeping the best score.
    """
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    num_tasks = min(
        num_shards * num_blocks, 8 * index.sparkSession.sparkContext.defaultParallelism
    )

    def replicate(df: DataFrame, key_col: str, count: int) -> GroupedData:
        task = F.pmod(
            F.col("block").cast("bigint") * num_shards + F.col("shard"),
            F.lit(num_tasks),
        ).cast("int")
        replicas = df.withColumn(
            key_col, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        ).withColumn("task", task)
        return replicas.repartitionById(num_tasks, "task").groupBy(
            "task", "dimension", "shard", "block"
        )

    index_groups = replicate(index, "block", num_blocks)
    query_groups = replicate(
        valid_queries.withColumn("block", _hash_bucket(num_blocks)), "shard", num_shards
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        lambda shard, query_block: _search_shard(
            shard, query_block, k, max(beam_width, k + 1)
        ),
        "query_id bigint, id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        candidates.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    # Spark treats NaN as greater than infinity, so this comparison also rejects NaN.
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return df.filter(F.col("id").isNotNull() & is_finite & is_nonzero).withColumn(
        "dimension", F.size("vector")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_buckets)).cast("int")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling preserves cosines and avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _layer_columns(level: int, degree: int) -> np.ndarray:
    """Return the indices of a layer's entries in a node's flat neighbour array."""
    return np.arange((level + 1) * degree if level else 0, (level + 2) * degree)


def _build_shard_index(shard: pa.Table, degree: int, beam_width: int) -> pa.Table:
    # Duplicate vectors share a node. Otherwise they would fill each other's neighbour lists and disconnect the graph.
    distinct, inverse = np.unique(_to_matrix(shard), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(distinct))
    distinct, num_nodes = distinct[permutation], len(distinct)
    node, ids = np.unique(
        np.column_stack([np.argsort(permutation)[inverse], shard["id"].to_numpy()]),
        axis=0,
    ).T

    vectors, norms = _rescale_vectors(distinct)
    layers = HnswGraph.build(vectors / norms[:, None], degree, beam_width).layers
    offsets = sizes_to_offsets(
        sum((np.arange(num_nodes) < len(layer)) * layer.shape[1] for layer in layers)
    )
    neighbours = np.empty(offsets[-1], np.int32)
    for level, layer in enumerate(layers):
        neighbours[offsets[: len(layer), None] + _layer_columns(level, degree)] = layer
    return pa.table(
        {
            "dimension": shard["dimension"][:num_nodes],
            "shard": shard["shard"][:num_nodes],
            "degree": np.full(num_nodes, degree, np.int32),
            "node": np.arange(num_nodes, dtype=np.int32),
            "ids": to_list_array(
                np.ascontiguousarray(ids), np.append(find_run_starts(node), len(node))
            ),
            "vector": to_list_array(
                distinct.ravel(), np.arange(num_nodes + 1) * distinct.shape[1]
            ),
            "neighbours": to_list_array(neighbours, offsets),
        }
    )


def _load_layers(shard: pa.Table) -> list[np.ndarray]:
    degree = shard["degree"][0].as_py()
    neighbours = pc.list_flatten(shard["neighbours"]).to_numpy()
    sizes = pc.list_value_length(shard["neighbours"]).to_numpy()
    starts = sizes_to_offsets(sizes)[:-1, None]
    levels = range(sizes[0] // degree - 1)
    return [
        neighbours[
            starts[sizes >= (level + 2) * degree] + _layer_columns(level, degree)
        ]
        for level in levels
    ]


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not shard.num_rows:
        return results[0]
    shard = shard.sort_by("node")
    vectors, norms = _rescale_vectors(_to_matrix(shard))
    graph = HnswGraph(vectors / norms[:, None], _load_layers(shard))
    ids = pc.list_flatten(shard["ids"]).to_numpy()
    id_counts = pc.list_value_length(shard["ids"]).to_numpy()
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors, query_norms = _rescale_vectors(_to_matrix(batch))
        # The graph ranks in single precision, so fetch twice as many candidates as needed and rescore them exactly.
        candidates = graph.search(query_vectors / query_norms[:, None], beam_width)[
            :, : 2 * (k + 1)
        ]
        query = np.nonzero(candidates >= 0)[0]
        node = candidates[candidates >= 0]
        scores = (query_vectors[query] * vectors[node]).sum(axis=1) / (
            query_norms[query] * norms[node]
        )

        # All ids of a node have the same score, so only its first k + 1 can reach the top k.
        hit, id_index = ragged_indices(np.minimum(id_counts[node], k + 1))
        query = query[hit]
        scores = scores[hit]
        hit_ids = ids[sizes_to_offsets(id_counts)[node[hit]] + id_index]
        query_ids = batch["id"].to_numpy()[query]
        order = np.lexsort((hit_ids, -scores, query))
        order = order[hit_ids[order] != query_ids[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[top_k],
                    "id": hit_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
