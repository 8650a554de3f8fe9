"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

An inner product is the sum of partial scores over `lists` slices of the dimensions. For a given query, each slice
of each row block forms a local list of partial scores.

1. Each list contributes its top rows as candidates, and each block contributes its best row overall. The k-th best
   candidate score is a safe cutoff: it is a lower bound on the true k-th best score.
2. The cutoff is sent to the blocks whose best row meets it, of which there are at most k; all others are pruned.
   A row can meet the cutoff only if it meets the uniform threshold, cutoff / lists, in at least one list, so it
   is sufficient to collect those entries.
3. The missing partial scores of the collected rows are looked up, and the rows are ranked by exact score.

Queries and rows are stored in blocks of bounded size, and each task reads the blocks it scores. No vectors pass
through the driver, and all slices of a row are in the same task, so lookups are local.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from velolake.llm.batches import Batches, map_batches
from velolake.llm.task_files import as_uri, read_parquet
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize, materialized, allocate_scratch_path

_SCORES_PER_BLOCK = 1 << 20
_MIN_BLOCK_ROWS = 1024
_TASKS_PER_CORE = 16
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_OVERFLOW_MESSAGE = "A score among the best does not fit 64 bits."
_ENTRY_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return one row per `vec_id`, with its `embedding` quantized to an integer `vector` as floor(scale * x).

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Duplicate ids keep
    the lexicographically greatest vector.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_df = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    vector_expr = (
        f"max(transform(embedding, x -> floor({scale} * double(x)))) AS vector"
    )
    return summarize(valid_df, ["bigint(vec_id) AS vec_id"], vector_expr)


@materialized
def search(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the `rank` and `score` of the top k rows for each query, or of all rows if there are fewer.

    Both inputs must match the output of `quantize`. They are read multiple times, so materialize them first.
    Self-matches (rows with the query's id) are excluded, and ties go to the smaller id. Shorter vectors are
    treated as zero-padded. Scores are exact integers; the search fails if a score in the result overflows 64 bits.
    Empty inputs return no rows.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    (width,) = queries.selectExpr("greatest(max(size(vector)), 1)").first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    stages = _TopKStages(_Blocks.store(rows, width, block_bytes, cores), k, lists)

    candidates = materialize(
        stages.heads(rows.sparkSession, _Blocks.store(queries, width, block_bytes))
    )
    cutoffs = (
        _rank_top_k(candidates, k)
        .filter(f"rank = {k}")
        .selectExpr("query_id", "score AS cutoff", "vec_id AS cutoff_id")
    )
    block_maxima = lookup(
        candidates.filter("is_best"), materialize(cutoffs), ["query_id"]
    )
    block_maxima = block_maxima.fillna({"cutoff": _LOWEST, "cutoff_id": _HIGHEST})
    eligible = block_maxima.filter(
        "score > cutoff OR score = cutoff AND vec_id <= cutoff_id"
    ).drop("vec_id", "score")
    requests = eligible.drop("is_best").join(
        queries.selectExpr("vec_id AS query_id", "vector"), "query_id"
    )

    top_k = _rank_top_k(stages.within_cutoffs(requests), k)
    return top_k.selectExpr(
        "* EXCEPT (score)",
        f"if(score = {_LOWEST}L, raise_error('{_OVERFLOW_MESSAGE}'), score) AS score",
    )


@dataclass(frozen=True)
class _Blocks:
    """Vectors in shared scratch storage, hash-partitioned into `count` blocks."""

    folder: str
    count: int
    width: int

    @classmethod
    def store(
        cls, vectors: DataFrame, width: int, block_bytes: int, cores: int = 1
    ) -> "_Blocks":
        spark = vectors.sparkSession
        n_rows = vectors.count()
        n_blocks = max(
            -(-8 * (width + 1) * n_rows // block_bytes),
            min(cores, n_rows // _MIN_BLOCK_ROWS),
            1,
        )
        folder = as_uri(spark, allocate_scratch_path(spark))
        bucketed_df = vectors.selectExpr(
            "vec_id", "vector", f"pmod(xxhash64(vec_id), {n_blocks}) AS block"
        )
        bucketed_df.repartition("block").write.partitionBy("block").parquet(folder)
        return cls(folder, n_blocks, width)

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's ids in ascending order, and their vectors. Runs on executors."""
        if (table := read_parquet(f"{self.folder}/block={block}")) is None:
            return np.empty(0, np.int64), np.empty((0, self.width), np.int64)
        table = table.sort_by("vec_id")
        return table["vec_id"].to_numpy(), _to_matrix(table["vector"], self.width)


@dataclass(frozen=True)
class _TopKStages:
    rows: _Blocks
    k: int
    lists: int

    def heads(self, spark: SparkSession, queries: _Blocks) -> DataFrame:
        """Phase 1: return the top k candidates per query and `block`, flagging the first with `is_best`."""

        def scan(batches: Batches) -> Iterator[list]:
            read_block = lru_cache(maxsize=1)(self.rows.read)
            for pair_id in (
                pair_id for batch in batches for pair_id in batch["id"].to_pylist()
            ):
                block, query_block = divmod(pair_id, queries.count)
                (ids, vectors), (query_ids, query_vectors) = read_block(
                    block
                ), queries.read(query_block)
                for query_slice, partial_scores in self._tiles(query_vectors, vectors):
                    entries, ranks = self._first_k(
                        self._named(query_ids[query_slice], ids, partial_scores)
                    )
                    yield [*entries, np.full(len(ranks), block), ranks == 0]

        n_pairs = self.rows.count * queries.count
        pairs = spark.range(
            0,
            n_pairs,
            1,
            min(n_pairs, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        return map_batches(pairs, scan, f"{_ENTRY_SCHEMA}, block long, is_best boolean")

    def within_cutoffs(self, requests: DataFrame) -> DataFrame:
        """Phases 2 and 3: return the top k rows that meet the cutoff for each requested query and `block`."""

        def scan(batches: Batches) -> Iterator[list]:
            read_block = lru_cache(maxsize=1)(self.rows.read)
            for batch in batches:
                for block in batch["block"].unique():
                    group, (ids, vectors) = batch.filter(
                        pc.equal(batch["block"], block)
                    ), read_block(block.as_py())
                    for query_slice, partial_scores in self._tiles(
                        _to_matrix(group["vector"], self.rows.width), vectors
                    ):
                        yield list(
                            self._first_k(
                                self._collected(group[query_slice], ids, partial_scores)
                            )[0]
                        )

        # Range partitioning co-locates a block's requests, but splits hot blocks across tasks to limit skew.
        sorted_df = requests.repartitionByRange(
            self.rows.count, "block", "query_id"
        ).sortWithinPartitions("block")
        return map_batches(sorted_df, scan, _ENTRY_SCHEMA)

    def _tiles(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query slice with its partial scores, indexed by list, query and row.

        Doubles are exact as long as no sum can reach 2^53; otherwise Python integers are used.
        """
        if not queries.size or not vectors.size:
            return
        score_bound = (
            np.abs(queries, dtype=float).sum(axis=1).max()
            * np.abs(vectors, dtype=float).max()
        )
        dtypes = (float, np.int64) if score_bound < 2**53 else (object, object)
        slices = list(
            zip(
                *(
                    np.array_split(matrix.astype(dtypes[0]), self.lists, 1)
                    for matrix in (queries, vectors)
                )
            )
        )
        step = max(_SCORES_PER_BLOCK // len(vectors), 1)
        for query_slice in (
            slice(start, start + step) for start in range(0, len(queries), step)
        ):
            yield query_slice, np.array(
                [left[query_slice] @ right.T for left, right in slices], dtypes[1]
            )

    def _named(
        self, query_ids: np.ndarray, ids: np.ndarray, partial_scores: np.ndarray
    ) -> np.ndarray:
        # Take k + 1 candidates per list, since one may be a self-match.
        kth = max(len(ids) - self.k - 1, 0)
        is_not_self = query_ids[:, None] != ids
        scores = _to_int64(np.where(is_not_self, partial_scores.sum(axis=0), _LOWEST))
        is_candidate = np.zeros(scores.shape, bool)
        for rows in (
            *np.argpartition(partial_scores, kth, axis=2)[:, :, kth:],
            scores.argmax(axis=1, keepdims=True),
        ):
            np.put_along_axis(is_candidate, rows, True, axis=1)
        query, row = np.nonzero(is_candidate & is_not_self)
        return np.array([query_ids[query], ids[row], scores[query, row]])

    def _collected(
        self, requests: pa.RecordBatch, ids: np.ndarray, partial_scores: np.ndarray
    ) -> np.ndarray:
        query_ids, cutoffs, cutoff_ids = (
            requests[name].to_numpy() for name in ("query_id", "cutoff", "cutoff_id")
        )
        meets_threshold = (partial_scores >= (cutoffs // self.lists)[:, None]).any(
            axis=0
        ) | (cutoffs == _LOWEST)[:, None]
        query, row = np.nonzero(meets_threshold & (query_ids[:, None] != ids))
        scores = _to_int64(partial_scores[:, query, row].sum(axis=0))
        meets_cutoff = (scores > cutoffs[query]) | (scores == cutoffs[query]) & (
            ids[row] <= cutoff_ids[query]
        )
        return np.array([query_ids[query], ids[row], scores])[:, meets_cutoff]

    def _first_k(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k entries per query and their zero-based ranks."""
        query_ids, ids, scores = entries
        entries = entries[:, np.lexsort([ids, ~scores, query_ids])]
        ranks = np.arange(len(ids)) - entries[0].searchsorted(entries[0])
        return entries[:, ranks < self.k], ranks[ranks < self.k]


def _rank_top_k(entries: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return entries.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to `width`."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast scores to int64, clamping those below its range to `_LOWEST`.

    Scores above the range raise an error, since they are certain to affect the top k.
    """
    if scores.dtype != object:
        return scores
    if (scores > _HIGHEST).any():
        raise OverflowError(_OVERFLOW_MESSAGE)
    return np.maximum(scores, _LOWEST).astype(np.int64)
