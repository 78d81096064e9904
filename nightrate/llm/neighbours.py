"""Approximate nearest neighbours by multiprobe p-stable hashing.

Rows are hash-partitioned into shards by id. Each shard is indexed independently with the same
hash functions, so a skewed bucket is spread across all shards. A block of queries probes each
shard, merges the candidates from all tables, ranks them by exact distance and emits only the top k.

Vectors are rows of ``vec_id`` and ``embedding``. Pass them through ``filter_valid_vectors`` first.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number, xxhash64

from nightrate.llm.corpus import IS_USABLE_VECTOR
from nightrate.llm.pstable import BucketIndex, HashTables, ProbingConfig
from nightrate.llm.storage import stored
from nightrate.operators.columns import aggregate

SHARD_VALUES = 1 << 22
WIDTH_GROWTH_FACTOR = 1.15

log = logging.getLogger(__name__)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Materialize one valid row per ``vec_id``, with its ``embedding`` cast to double precision.

    Vectors are dropped if they are null, empty or zero, have a null or non-finite component, or
    have no id. For duplicate ids, the vector that sorts first is kept. Other columns are ignored.
    """
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    valid_vectors = typed.filter(f"vec_id IS NOT NULL AND {IS_USABLE_VECTOR}")
    return stored(aggregate(valid_vectors, "vec_id", embedding="min(embedding)"))


def tune_probing(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    n_samples: int = 128,
    base_config: ProbingConfig = ProbingConfig(),
) -> ProbingConfig:
    """Find a small bucket width and probe count that still achieve ``target_recall``.

    Recall is measured against a brute-force search of all ``vectors`` for at most ``n_samples``
    queries; only those queries and their neighbours are collected. The width is increased until
    the target is met within the probe limit of ``base_config``.
    """
    sample = stored(queries.orderBy(xxhash64("vec_id")).limit(n_samples))
    ground_truth = stored(exact_neighbours(vectors, sample, k))
    # The ground truth has at most n_samples * k rows, so it is safe to broadcast.
    neighbours = aggregate(
        vectors.join(broadcast(ground_truth), "vec_id"),
        "query_id",
        near="collect_list(embedding)",
        distances="collect_list(score)",
    )
    query_rows = sample.join(neighbours, expr("vec_id = query_id")).collect()
    distances = [d for row in query_rows for d in row.distances if 0 < d < math.inf]
    if not distances:
        return base_config

    radius = float(np.quantile(distances, target_recall, method="inverted_cdf"))
    config = replace(base_config, width=1.5 * radius)
    while True:
        tables = {
            n: HashTables(config, n) for n in {len(row.embedding) for row in query_rows}
        }
        probe_counts = np.concatenate(
            [
                _count_required_probes(
                    tables[len(row.embedding)], row.embedding, row.near
                )
                for row in query_rows
            ]
        )
        required_probes = np.sort(probe_counts)[
            math.ceil(target_recall * len(probe_counts)) - 1
        ]
        if required_probes <= base_config.n_probes:
            config = replace(
                config, n_probes=max(int(required_probes), base_config.n_tables)
            )
            log.info(
                "%s finds %.3f of the sample",
                config,
                np.mean(probe_counts <= config.n_probes),
            )
            return config
        config = replace(config, width=config.width * WIDTH_GROWTH_FACTOR)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: ProbingConfig,
    k: int = 10,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean
    distance. Ties go to the smaller id. A query can match any vector of the same dimension except
    the one with its own id. Queries with fewer than ``k`` results fall back to brute-force search.
    The result is empty if either input is empty.
    """
    results = stored(_search(vectors, queries, k, config, shard_values))
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = queries.join(complete_ids, expr("vec_id = query_id"), "anti")
    if incomplete_queries.isEmpty():
        return results
    fallback_results = exact_neighbours(
        vectors, stored(incomplete_queries), k, shard_values
    )
    return results.join(complete_ids, "query_id", "semi").unionByName(fallback_results)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Run the brute-force equivalent of ``nearest_neighbours``, the ground truth for recall."""
    return _search(vectors, queries, k, None, shard_values)


def _count_required_probes(
    tables: HashTables, query: list[float], neighbours: list[list[float]]
) -> np.ndarray:
    """Return the number of probes needed to find each neighbour, or infinity if none finds it."""
    probe_ranks = {
        key: n for n, key in enumerate(tables.probes(np.array(query)).tolist(), 1)
    }
    bucket_keys = tables.buckets(np.array(neighbours)).T.tolist()
    return np.array(
        [min(probe_ranks.get(key, math.inf) for key in keys) for keys in bucket_keys]
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: ProbingConfig | None,
    shard_values: int,
) -> DataFrame:
    def estimate_partition_count(df: DataFrame) -> int:
        # A row's hash table entries use about as much memory as 64 vector components.
        [n_values] = df.selectExpr("coalesce(sum(size(embedding) + 64), 0)").first()
        return n_values // shard_values + 1

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "embedding",
            "size(embedding) AS n_dims",
            f"{partition_col == 'block'} AS is_query",
            f"pmod(xxhash64(vec_id), {n_partitions[partition_col]}) AS {partition_col}",
            f"explode(sequence(0L, {n_partitions[replica_col] - 1})) AS {replica_col}",
        )

    def search_group(group: pa.Table) -> pa.Table:
        return _search_shard(group, k, config)

    n_partitions = {
        "shard": estimate_partition_count(vectors),
        "block": estimate_partition_count(queries),
    }
    partitioned = partition_and_replicate(vectors, "shard", "block").unionByName(
        partition_and_replicate(queries, "block", "shard")
    )
    shard_top_k = partitioned.groupBy("n_dims", "shard", "block").applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(group: pa.Table, k: int, config: ProbingConfig | None) -> pa.Table:
    def to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["embedding"]).to_numpy()
        return table["vec_id"].to_numpy(), values.reshape(
            -1, group["n_dims"][0].as_py()
        )

    ids, vectors = to_sorted_arrays(group.filter(pc.invert(group["is_query"])))
    index = BucketIndex(config, vectors) if config and len(ids) else None
    results = {"query_id": [ids[:0]], "vec_id": [ids[:0]], "score": [np.zeros(0)]}
    for query_id, query in zip(*to_sorted_arrays(group.filter(group["is_query"]))):
        candidates = index.candidates(query) if index else np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_id]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[:k]
        results["query_id"].append(np.full(len(nearest), query_id))
        results["vec_id"].append(ids[candidates[nearest]])
        results["score"].append(distances[nearest])
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})
