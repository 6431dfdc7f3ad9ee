"""Find near-duplicate embeddings with an exact cosine similarity self-join, tiled along the principal axes.

Unit vectors are rotated so that their leading coordinates carry most of the variance. The rotation preserves cosine
similarity and allows most pairs to be pruned early, at two levels:

- Vectors are tiled along the leading axes, and two tiles are compared only if their bounding boxes are close enough.
- Within a tile pair, dot products are accumulated starting from the leading axes. The contribution of the remaining
  axes is bounded by the product of the two suffix norms, so a vector is pruned as soon as none of its pairs can reach
  the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm import links
from feedwarden.llm.arrays import sizes_to_offsets, to_list_array
from feedwarden.llm.frames import integer_divide, map_groups, with_cumulative_offset
from feedwarden.workspace import materialise, working_tables

BOUNDING_BOX_AXES = 4
STRIP_VECTORS = 128

# Tolerance added to the pruning bounds, so that rounding errors in the rotation never prune a matching pair.
_EPSILON = 1e-9
_LEAST_CELL, _PARTS_PER_CELL = 0.01, 16


def cluster_by_cosine(
    vectors: DataFrame, threshold: float = 0.98, tile_vectors: int = 2048
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` and `kept` flag, which marks a component's first row.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`s, in double
    precision, is at least `threshold`. Every such pair is found. Each connected component is identified by its smallest
    id.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Repeated rows are linked like any other exact
    duplicates. Other columns are ignored, and empty input gives empty output.
    """
    hash_halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "label", "embedding")), 16, "0")
        for seed in range(2)
    )
    content_hash = F.when(_is_comparable(), F.unhex(F.concat(*hash_halves)))
    hashed = vectors.select(
        "vec_id", "label", "embedding", content_hash.alias("content")
    )

    with working_tables(vectors.sparkSession, "cosine") as materialise_temp:
        nodes = hashed.dropna(subset="content").groupBy("content")
        nodes = nodes.agg(
            F.min("vec_id").cast("bigint").alias("node"),
            F.count("*").alias("copies"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("group"),
            F.first("embedding").alias("embedding"),
        )
        nodes = materialise_temp(nodes)
        axes = compute_principal_axes(nodes)
        radius = math.sqrt(2 * (1 - threshold) + _EPSILON)
        tiled = materialise_temp(_assign_tiles(nodes, axes, radius, tile_vectors))
        paired = tiled.drop("leading").join(
            _neighbouring_tiles(tiled, radius), ["group", "tile"]
        )
        paired = links.explode_tile_pairs(paired, F.col("neighbours")).drop(
            "neighbours"
        )
        matches = materialise_temp(
            links.find_links(paired, partial(_make_cosine_comparison, axes, threshold))
        )
        clusters = materialise(links.build_clusters(nodes, matches), "vector-classes")
    clustered = links.with_clusters(
        hashed.select("vec_id", "content"), clusters, "vec_id"
    )
    return clustered.select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), "kept"
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Run PCA on the L2-normalised `embedding`s of the most common dimension.

    Returns the principal axes as columns, in descending order of variance.
    """
    dim = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if dim is None:
        return np.eye(0)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_l2_normalise(_to_matrix(batch["embedding"])), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"axis": np.arange(dim + 1), "sums": _matrix_to_list_array(moments)}
        )

    def merge_moments(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        sums = np.add.reduceat(_to_matrix(batch["sums"]), offsets[:-1])
        return pa.record_batch(
            {
                "axis": batch["axis"].take(offsets[:-1]),
                "sums": _matrix_to_list_array(sums),
            }
        )

    schema = "axis long, sums array<double>"
    partial_sums = (
        vectors.select("embedding")
        .filter(F.size("embedding") == dim)
        .mapInArrow(accumulate_moments, schema)
    )
    sums = _to_matrix(
        map_groups(partial_sums, ["axis"], merge_moments, schema)
        .toArrow()
        .sort_by("axis")["sums"]
        .combine_chunks()
    )
    means = sums / sums[-1, -1]
    return np.linalg.eigh(means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1]))[
        1
    ][:, ::-1].copy()


def _is_comparable() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    any_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.isnotnull("vec_id") & F.isnotnull("label") & all_finite & any_nonzero


def _assign_tiles(
    nodes: DataFrame, axes: np.ndarray, radius: float, tile_vectors: int
) -> DataFrame:
    """Add the `leading` coordinates and a `tile` id, assigned by chunking each group's rows in grid cell order."""

    @F.arrow_udf("array<double>")
    def project_leading(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        coordinates = np.zeros((len(dims), BOUNDING_BOX_AXES))
        for dim in np.unique(dims):
            rotated = _project_onto_axes(
                _to_matrix(embeddings.filter(dims == dim)), axes[:, :BOUNDING_BOX_AXES]
            )
            coordinates[dims == dim, :dim] = rotated[:, :BOUNDING_BOX_AXES]
        return _matrix_to_list_array(coordinates)

    cells = (
        _grid_cell(F.col("leading")[axis], radius) for axis in range(BOUNDING_BOX_AXES)
    )
    salted_cell = F.array(*cells, F.pmod(F.xxhash64("content"), F.lit(_PARTS_PER_CELL)))
    numbered = with_cumulative_offset(
        nodes.withColumn("leading", project_leading("embedding")),
        "group",
        salted_cell,
        ["content"],
        F.lit(1),
    )
    return numbered.withColumn("tile", integer_divide("offset", tile_vectors)).drop(
        "offset"
    )


def _grid_cell(coordinate: Column, radius: float) -> Column:
    return F.floor(coordinate / max(radius, _LEAST_CELL))


def _neighbouring_tiles(tiled: DataFrame, radius: float) -> DataFrame:
    """Return each tile's `neighbours`: the tiles, including itself, with a bounding box within `radius` of its own."""
    low, high = (
        F.array(*(agg_fn(F.col("leading")[axis]) for axis in range(BOUNDING_BOX_AXES)))
        for agg_fn in (F.min, F.max)
    )
    boxes = tiled.groupBy("group", "tile").agg(low.alias("low"), high.alias("high"))

    def explode_cells(margin: float) -> DataFrame:
        cells = F.sequence(
            _grid_cell(F.col("low")[0] - margin, radius),
            _grid_cell(F.col("high")[0] + margin, radius),
        )
        return boxes.withColumn("cell", F.explode(cells))

    def axis_distance(axis: int) -> Column:
        above = F.col("other_low")[axis] - F.col("high")[axis]
        below = F.col("low")[axis] - F.col("other_high")[axis]
        return F.greatest(above, below, F.lit(0.0))

    other_boxes = explode_cells(0).toDF(
        "group", "other", "other_low", "other_high", "cell"
    )
    tile_pairs = explode_cells(radius).join(other_boxes, ["group", "cell"])
    tile_pairs = tile_pairs.filter(
        sum(axis_distance(axis) ** 2 for axis in range(BOUNDING_BOX_AXES)) <= radius**2
    )
    return tile_pairs.groupBy("group", "tile").agg(
        F.collect_set("other").alias("neighbours")
    )


def _make_cosine_comparison(
    axes: np.ndarray, threshold: float, batch: pa.RecordBatch
) -> links.Comparison:
    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_tile, right_tile = (
            _Tile(_to_matrix(batch["embedding"].take(rows)), axes)
            for rows in (left, right)
        )
        linked = np.zeros((len(left), len(right)), bool)
        for strip in np.array_split(
            np.argsort(left_tile.rotated[:, 0]), math.ceil(len(left) / STRIP_VECTORS)
        ):
            rows, columns = left_tile.within_reach(strip, right_tile, threshold)
            linked[np.ix_(rows, columns)] = (
                left_tile.cosines(rows, right_tile, columns) >= threshold
            )
        return linked

    return compare


class _Tile:
    """A tile's vectors, their rotated unit vectors, and the suffix norms after 1/8, 1/4 and 1/2 of the axes."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self.vectors = _rescale(vectors)
        self.rotated = _project_onto_axes(vectors, axes)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.cuts = [0, *(vectors.shape[1] // divisor for divisor in (8, 4, 2))]
        self.suffix_norms = {
            cut: np.linalg.norm(self.rotated[:, cut:], axis=1) for cut in self.cuts[1:]
        }

    def within_reach(
        self, rows: np.ndarray, other: "_Tile", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices from `rows` and from `other` that are in a pair whose upper bound meets the threshold."""
        columns = np.arange(len(other.vectors))
        products = np.zeros((len(rows), len(columns)))
        for start, stop in pairwise(self.cuts):
            products += (
                self.rotated[rows, start:stop] @ other.rotated[columns, start:stop].T
            )
            residual_bound = np.outer(
                self.suffix_norms[stop][rows], other.suffix_norms[stop][columns]
            )
            is_candidate = products + residual_bound >= threshold - _EPSILON
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            products = products[np.ix_(row_mask, column_mask)]
            if not len(rows):
                break
        return rows, columns

    def cosines(
        self, rows: np.ndarray, other: "_Tile", columns: np.ndarray
    ) -> np.ndarray:
        products = self.vectors[rows] @ other.vectors[columns].T
        return products / np.sqrt(np.outer(self.squares[rows], other.squares[columns]))


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        sizes_to_offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors and project them onto `axes`.

    Vectors of a different dimension are only normalised, which makes the join slower but no less exact.
    """
    return (
        _l2_normalise(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalise(vectors)
    )
