"""Detect near-duplicate embeddings using tiled int8 matrix products with rigorous error bounds.

Each distinct vector is normalised to unit length and quantised to int8 codes, and the norm of the residual is stored
as its error. If x = x' + e and y = y' + f, then |dot(x, y) - dot(x', y')| <= |e| + (1 + |e|)|f|. Multiplying two
quantised tiles therefore decides nearly every pair; only pairs within their error bound of the threshold are
recomputed in double precision.

Pairs are never materialized as rows: each tile pair yields a link count and one spanning forest edge per vector. By
default all tile pairs are compared, which is exact but quadratic in the number of distinct vectors. Beyond a few
million vectors, use :class:`Buckets` for locality-sensitive hashing (LSH).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from sparkmarts.llm.groups import with_group_representative
from sparkmarts.operators.components import lowest_reachable
from sparkmarts.session import get_shuffle_partitions
from sparkmarts.workspace import Intermediates, materialize

TILE_VALUES = 2**19

_BUCKET_KEYS = ["dimensions", "table", "bucket"]
_TILES_PER_TASK = 128
_DOT_PRODUCT_BATCH_SIZE = 2**20
_MAX_QUANTISED_VALUE = 127
# Integer sums are exact in single precision up to this value.
_FLOAT32_MAX_EXACT_INT = 2**24
# Well above the floating-point rounding error in the scales, quantisation errors and cosine estimates.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Buckets:
    """Random hyperplane LSH settings. Vectors are compared only if they share a bucket in at least one hash table.

    With ``planes=0``, all pairs are compared. Each plane halves the bucket size, and enough tables are used to find a
    pair at the threshold with probability ``recall``. Closer pairs have higher recall, with no false positives.
    """

    planes: int = 0
    recall: float = 0.99
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.planes < 64 and 0 < self.recall < 1):
            raise ValueError(
                "Buckets take 0 to 63 planes and a recall strictly between 0 and 1"
            )

    def signatures(self, vector: Column, threshold: float) -> Column:
        """Return the vector's bucket id in each hash table."""
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self.planes
        table_count = (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )

        @arrow_udf("array<bigint>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            dims = vectors.value_lengths().to_numpy()
            bucket_ids = np.zeros((len(vectors), table_count), np.int64)
            for dim in np.unique(dims):
                matrix = _rescale_vectors(
                    vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
                )
                all_normals = np.random.default_rng(self.seed).normal(
                    size=(table_count, dim, self.planes)
                )
                for table, normals in enumerate(all_normals):
                    bucket_ids[dims == dim, table] = (matrix @ normals > 0) @ (
                        1 << np.arange(self.planes)
                    )
            return pa.array(list(bucket_ids))

        return hash_vectors(vector) if self.planes else array(lit(0).cast("bigint"))


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    buckets: Buckets = Buckets(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Cluster rows by linking those whose ``embedding`` cosine similarity is at least ``threshold``. Return per row:

    * ``vec_id`` and ``n_links``, the number of other rows it is linked to. Duplicate rows link to each other.
    * ``component_id``: the minimum id in its connected component; null only if every id in the component is null.
    * ``kept``: whether ``vec_id`` equals ``component_id``.

    A vector that is null, empty or zero, or contains a null, NaN or infinity, has no links, and vectors of different
    dimensions never link. ``tile_values`` is the target number of values per tile and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {threshold}")
    rows = vectors.select(
        "vec_id",
        col("embedding").alias("vector"),
        _is_valid_vector(col("embedding")).alias("usable"),
    )
    valid_rows = rows.filter("usable")
    with Intermediates(vectors.sparkSession, "embeddings") as intermediates:
        deduplicated = valid_rows.groupBy("vector").agg(
            F.min("vec_id").alias("first"), count("*").alias("copies")
        )
        node_cols = {
            "node": monotonically_increasing_id(),
            "buckets": buckets.signatures(col("vector"), threshold),
        }
        nodes = intermediates.materialize(deduplicated.withColumns(node_cols))
        matches = intermediates.materialize(
            _compare_tiles(
                intermediates.materialize(
                    _build_tiles(nodes, tile_values, intermediates)
                ),
                threshold,
            )
        )

        edges = (
            matches.filter(col("node") != col("root"))
            .selectExpr("root AS source", "node AS target")
            .distinct()
        )
        nodes_with_counts = nodes.drop("buckets").join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        clustered_rows = valid_rows.join(
            with_group_representative(nodes_with_counts, edges, intermediates), "vector"
        ).select(
            "vec_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            "leader",
        )
        groups = clustered_rows.union(
            rows.filter(~col("usable")).select("vec_id", lit(0), "vec_id")
        )
        is_representative = coalesce(col("vec_id") == col("leader"), lit(False))
        return materialize(
            groups.withColumn("kept", is_representative).withColumnRenamed(
                "leader", "component_id"
            ),
            "vector_groups",
        )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _build_tiles(
    nodes: DataFrame, tile_values: int, intermediates: Intermediates
) -> DataFrame:
    """Build one row per tile of quantised vectors. Buckets are hash-partitioned to avoid skew from similar vectors."""
    members = nodes.select(
        "*",
        size("vector").alias("dimensions"),
        posexplode("buckets").alias("table", "bucket"),
    )
    tile_counts = members.groupBy(_BUCKET_KEYS).agg(
        ceil(F.sum("dimensions") / tile_values).alias("tiles")
    )
    tile_assignments = members.join(
        intermediates.materialize(tile_counts), _BUCKET_KEYS
    ).withColumns(
        {
            "tile": pmod(xxhash64("vector"), "tiles"),
            "buckets": F.slice("buckets", 1, col("table")),
        }
    )
    schema = (
        "dimensions int, table int, bucket bigint, tiles bigint, tile bigint, nodes array<bigint>, "
        "copies array<bigint>, earlier_buckets array<bigint>, codes binary, scales array<double>, "
        f"errors array<double>, values {nodes.schema['vector'].dataType.simpleString()}"
    )
    return tile_assignments.groupBy(*_BUCKET_KEYS, "tiles", "tile").applyInArrow(
        _quantise_tile, schema
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair in a bucket, return every linked ``node`` with its ``links`` count and its tree's ``root``."""
    replica_count = tiles.agg(F.sum("tiles")).first()[0] or 0
    partition_count = max(
        get_shuffle_partitions(tiles.sparkSession), replica_count // _TILES_PER_TASK
    )
    replicated = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    paired = replicated.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )
    pairs = paired.repartition(partition_count, *_BUCKET_KEYS, "low", "high").groupBy(
        *_BUCKET_KEYS, "low", "high"
    )
    return pairs.applyInArrow(
        lambda pair: _link_tiles(pair, threshold),
        "node bigint, links bigint, root bigint",
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise non-zero vectors to unit length and return their int8 codes, scales and L2 quantisation errors."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return codes, scales[:, 0], np.linalg.norm(unit_vectors - codes * scales, axis=1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, preserving cosines while preventing norm overflow and underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_tile(members: pa.Table) -> pa.Table:
    values = members["vector"].combine_chunks().flatten().to_numpy()
    codes, scales, errors = quantise(values.reshape(len(members), -1))
    keys = {name: members[name][:1] for name in (*_BUCKET_KEYS, "tiles", "tile")}
    fields = {
        "nodes": members["node"].to_numpy(),
        "copies": members["copies"].to_numpy(),
        "values": values,
    }
    fields |= {"codes": codes.tobytes(), "scales": scales, "errors": errors}
    fields["earlier_buckets"] = members["buckets"].combine_chunks().flatten().to_numpy()
    return pa.table(keys | {name: [value] for name, value in fields.items()})


@dataclass(frozen=True)
class _Tile:
    nodes: np.ndarray
    copies: np.ndarray
    earlier_buckets: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def from_row(cls, table: pa.Table, row: int) -> "_Tile":
        fields = {
            name: table[name][row].values.to_numpy()
            for name in ("nodes", "copies", "values", "scales", "errors")
        }
        vectors = _rescale_vectors(
            fields.pop("values").reshape(len(fields["nodes"]), -1)
        )
        # NumPy matrix multiplication is only fast for floats, so use the narrowest float type that keeps sums exact.
        dtype = (
            np.float32
            if vectors.shape[1] * _MAX_QUANTISED_VALUE**2 <= _FLOAT32_MAX_EXACT_INT
            else np.float64
        )
        codes = (
            np.frombuffer(table["codes"][row].as_buffer(), np.int8)
            .reshape(vectors.shape)
            .astype(dtype)
        )
        fields["earlier_buckets"] = (
            table["earlier_buckets"][row].values.to_numpy().reshape(len(vectors), -1).T
        )
        return cls(
            vectors=vectors,
            squares=np.einsum("ij,ij->i", vectors, vectors),
            codes=codes,
            **fields,
        )


def _link_tiles(pair: pa.Table, threshold: float) -> pa.Table:
    """Compute the link count and component root of each linked node in a tile pair.

    ``pair`` has two rows, or one if a tile is compared with itself or the other tile is empty.
    """
    tiles = [_Tile.from_row(pair, row) for row in range(len(pair))]
    nodes = np.concatenate([tile.nodes for tile in tiles])
    copies = np.concatenate([tile.copies for tile in tiles])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if len(pair) == 2 or pair["low"][0] == pair["high"][0]:
        for left, right in _find_similar_pairs(tiles[0], tiles[-1], threshold):
            right = right + len(nodes) - len(tiles[-1].nodes)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = lowest_reachable(roots[left], roots[right], len(nodes))[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    left: _Tile, right: _Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar vector pairs in two tiles, processing the left tile in bounded batches."""
    batch_size = max(1, _DOT_PRODUCT_BATCH_SIZE // len(right.nodes))
    cutoffs = (
        (threshold - _cosine_error_bound(left.errors, right.errors.max())) / left.scales
    ).astype(left.codes.dtype)
    right_scales = right.scales.astype(right.codes.dtype)
    for start in range(0, len(left.nodes), batch_size):
        products = left.codes[start : start + batch_size] @ right.codes.T
        products *= right_scales
        candidates = np.flatnonzero(
            products >= cutoffs[start : start + batch_size, None]
        )
        rows, columns = np.divmod(candidates, len(right.nodes))
        rows += start
        if left is right:
            candidates, rows, columns = (
                values[rows < columns] for values in (candidates, rows, columns)
            )
        margins = products.ravel()[candidates] * left.scales[rows] - threshold
        is_match = margins > 0
        borderline = np.flatnonzero(
            np.abs(margins)
            <= _cosine_error_bound(left.errors[rows], right.errors[columns])
        )
        for batch in np.array_split(
            borderline,
            1 + len(borderline) * left.vectors.shape[1] // _DOT_PRODUCT_BATCH_SIZE,
        ):
            dots = np.einsum(
                "ij,ij->i", left.vectors[rows[batch]], right.vectors[columns[batch]]
            )
            is_match[batch] = (
                dots
                / np.sqrt(left.squares[rows[batch]] * right.squares[columns[batch]])
                >= threshold
            )
        rows, columns = rows[is_match], columns[is_match]
        # Deduplicate across hash tables: count a pair only in the first table where it shares a bucket.
        for left_buckets, right_buckets in zip(
            left.earlier_buckets, right.earlier_buckets
        ):
            is_new_pair = left_buckets[rows] != right_buckets[columns]
            rows, columns = rows[is_new_pair], columns[is_new_pair]
        yield rows, columns


def _cosine_error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + (1 + left_error) * right_error + _ROUNDING_TOLERANCE
