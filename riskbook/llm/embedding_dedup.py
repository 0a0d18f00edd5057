"""Near-duplicate embeddings: all pairs of equal label above a cosine, compared tile by tile.

Vectors are scaled to length 1 and turned so that their coordinates come in order of variance (PCA),
so the first few carry most of what tells two vectors apart.  Equal vectors become one entry with a
count.  Entries are cut into tiles of neighbours along the first coordinate.  A pair of tiles whose
boxes lie too far apart is never compared; for the others a few leading coordinates are multiplied
first.  The rest of a product can add no more than the lengths of the two remaining parts, so only
pairs that could still reach the threshold get the next coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import batch_rows, connected_components, read_table, stored

TILE_ROWS = 1024
#: Neighbouring tiles whose common box is compared before their own.
GROUP_TILES = 64
#: Rows of a tile that are compared with the other tile at once.
BLOCK_ROWS = 128
#: Coordinates that each step of a comparison adds.
STEP = 16
#: Leading coordinates of a tile's box.
BOX_DIMS = 8
#: Far above the rounding error of a bound, far below any difference that matters.
SLACK = 1e-9

POINTS = "label long, dims int, first double, id long, copies long, point binary"
TILES = "label long, dims int, tile long, low array<double>, high array<double>, ids binary, copies binary, points binary"


def usable(vector: str) -> str:
    """SQL condition: the vector is not null or all zero and has only finite components."""
    bad = "x IS NULL OR isnan(x) OR abs(x) = double('infinity')"
    return f"coalesce(NOT exists({vector}, x -> {bad}) AND exists({vector}, x -> x <> 0), false)"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever the size of their components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _by_dims(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of the rows of each vector length."""
    dims = rows["vector"].value_lengths().to_numpy()
    for n in np.unique(dims):
        at = np.flatnonzero(dims == n)
        yield at, unit(rows["vector"].take(pa.array(at)).flatten().to_numpy().reshape(-1, n).astype(float))


def principal_axes(entries: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, orthogonal axes by falling variance of the unit vectors.

    Each task returns only its sum of products, of dims x dims numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for _, x in _by_dims(rows) if rows.num_rows else ():
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + x.T @ x
        for n, total in sums.items():
            yield pa.RecordBatch.from_pydict({"dims": np.full(n * n, n, np.int32), "cell": np.arange(n * n),
                                              "value": total.ravel()})

    cells = entries.select("vector").mapInArrow(run, "dims int, cell long, value double")
    total = cells.groupBy("dims", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return {int(n): np.linalg.eigh(part["value"].to_numpy().reshape(n, n))[1][:, ::-1]
            for n, part in total.groupby("dims")}


def turned(entries: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Unit vectors in coordinates along the axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at, x in _by_dims(rows) if rows.num_rows else ():
                x = x @ axes[x.shape[1]]
                own = rows.take(pa.array(at))
                yield pa.RecordBatch.from_pydict({
                    "label": own["label"], "dims": np.full(len(x), x.shape[1], np.int32), "first": x[:, 0],
                    "id": own["id"], "copies": own["copies"], "point": pa.array([p.tobytes() for p in x], pa.binary())})

    return entries.mapInArrow(run, POINTS)


def tiles(points: DataFrame) -> DataFrame:
    """Tiles of neighbours along the first coordinate, each with the box that holds its points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = TaskContext.get().partitionId() << 32, None

        def tile(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            x = np.frombuffer(b"".join(rows["point"].to_pylist())).reshape(rows.num_rows, -1)
            return pa.RecordBatch.from_pydict({
                "label": rows["label"][:1].combine_chunks(), "dims": rows["dims"][:1].combine_chunks(), "tile": [made],
                "low": [x[:, :BOX_DIMS].min(0)], "high": [x[:, :BOX_DIMS].max(0)],
                "ids": [rows["id"].to_numpy().tobytes()], "copies": [rows["copies"].to_numpy().tobytes()],
                "points": [x.tobytes()]})

        for rows in batches:
            held = pa.Table.from_batches([rows]) if held is None else pa.concat_tables([held, pa.Table.from_batches([rows])])
            while held.num_rows:
                key = np.stack([held["label"].to_numpy(), held["dims"].to_numpy()])
                same = int((key == key[:, :1]).all(0).argmin()) or held.num_rows
                if same == held.num_rows and same < TILE_ROWS:
                    break
                yield tile(held[:min(same, TILE_ROWS)])
                held, made = held[min(same, TILE_ROWS):], made + 1
        if held is not None and held.num_rows:
            yield tile(held)

    order = ["label", "dims", "first", "id"]
    return points.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, TILES)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of unit vectors whose product reaches the threshold, a block of ``a`` at a time."""
    rest_a, rest_b = (np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]) for x in (a, b))
    for start in range(0, len(a), BLOCK_ROWS):
        block = a[start:start + BLOCK_ROWS]
        product, done = block[:, :STEP] @ b[:, :STEP].T, STEP
        if done < a.shape[1]:
            bound = product + np.outer(rest_a[start:start + BLOCK_ROWS, done], rest_b[:, done])
            i, j = np.nonzero(bound >= threshold - SLACK)
        else:
            i, j = np.nonzero(product >= threshold)
        product = product[i, j]
        while done < a.shape[1]:
            product = product + np.einsum("ij,ij->i", block[i, done:done + STEP], b[j, done:done + STEP])
            done += STEP
            last = done >= a.shape[1]
            far = 0 if last else rest_a[start + i, done] * rest_b[j, done] + SLACK
            near = product + far >= threshold
            i, j, product = i[near], j[near], product[near]
        yield start + i, j


def forest(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the pairs connect it with."""
    root = np.arange(size)
    while True:
        before = root.copy()
        for i, j in pairs:
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            return root


def near_tiles(tiled: DataFrame, distance: float) -> DataFrame:
    """``dims, tile_a, tile_b``: the pairs of tiles of a label whose boxes lie within a squared distance.

    Neighbouring tiles are gathered in groups with a box of their own.  Groups are compared first, and only tiles of near
    groups after them, so the tiles of a large label spread over many tasks.
    """
    axes = range(BOX_DIMS)
    boxes = tiled.select("label", "dims", "tile", F.expr(f"tile DIV {GROUP_TILES}").alias("part"),
                         *[F.get(side, F.lit(i)).alias(f"{side}_{i}") for side in ("low", "high") for i in axes])
    groups = boxes.groupBy("label", "dims", "part").agg(*[F.min(f"low_{i}").alias(f"low_{i}") for i in axes],
                                                        *[F.max(f"high_{i}").alias(f"high_{i}") for i in axes])
    # Vectors with fewer coordinates than a box have nulls there, which add no distance.
    near = " + ".join(f"coalesce(pow(greatest(0D, a.low_{i} - b.high_{i}, b.low_{i} - a.high_{i}), 2), 0D)" for i in axes)
    near = f"{near} <= {distance}"
    parts = groups.alias("a").join(groups.alias("b"), F.expr(f"a.label = b.label AND a.dims = b.dims AND a.part <= b.part AND {near}"))
    parts = parts.selectExpr("a.label", "a.dims", "a.part AS part_a", "b.part AS part_b")
    keys = "p.label = {0}.label AND p.dims = {0}.dims AND p.part_{0} = {0}.part"
    return (parts.alias("p").join(boxes.alias("a"), F.expr(keys.format("a")))
            .join(boxes.alias("b"), F.expr(f"{keys.format('b')} AND a.tile <= b.tile AND {near}"))
            .selectExpr("a.dims", "a.tile AS tile_a", "b.tile AS tile_b"))


def tile_links(tiled: DataFrame, threshold: float) -> DataFrame:
    """``id, links, root``: for each pair of tiles, how many vectors each entry is linked with, and a linked id.

    Links from each entry to its root connect what the pairs of the two tiles connect, so the pairs
    themselves never leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                same = row["tile_a"] == row["tile_b"]
                ids, copies, points = ([np.frombuffer(row[f"{k}_{side}"], t) for side in "ab"]
                                       for k, t in (("ids", np.int64), ("copies", np.int64), ("points", np.float64)))
                n = len(ids[0])
                links, pairs = np.zeros(n + len(ids[1]), np.int64), []
                for i, j in close_pairs(*(p.reshape(-1, row["dims"]) for p in points), threshold):
                    if same:
                        i, j = i[i < j], j[i < j]
                    j = j + n
                    np.add.at(links, i, copies[1][j - n])
                    np.add.at(links, j, copies[0][i])
                    pairs.append((i, j))
                ids = np.concatenate(ids)
                if same:  # one tile twice: both halves are the same entries
                    links = links[:n] + links[n:]
                    ids, pairs = ids[:n], [(i, j - n) for i, j in pairs]
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"id": ids[at], "links": links[at], "root": ids[forest(len(ids), pairs)][at]})

    pairs = near_tiles(tiled, 2 - 2 * threshold + SLACK)
    for side in "ab":
        own = tiled.selectExpr(f"tile AS tile_{side}", *(f"{k} AS {k}_{side}" for k in ("ids", "copies", "points")))
        pairs = pairs.join(own, f"tile_{side}")
    return pairs.mapInArrow(run, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding, label``.

    Two vectors are linked when their labels are equal and not null and their cosine is at least
    ``threshold``.  ``n_links`` counts a row's direct links, ``component_id`` is the smallest vec_id that
    links lead to, and ``kept`` marks the row that stands for its group.  Vectors that are null, zero or
    hold null or non-finite components are linked with nothing, as are vectors of different length.
    Repeated rows are linked like other equal vectors, and rows that share a vec_id but not their vector are linked
    each by its own vector.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.selectExpr("CAST(vec_id AS LONG)", "CAST(label AS LONG)", "embedding AS vector").withColumn(
        "vector", F.expr(f"CASE WHEN vec_id IS NOT NULL AND label IS NOT NULL AND {usable('vector')} THEN vector END"))
    entries = stored(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("id", F.monotonically_increasing_id()))
    points = stored(turned(entries, principal_axes(entries)))
    with batch_rows(spark, 8):  # a row holds two whole tiles
        found = stored(tile_links(stored(tiles(points)), threshold))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.selectExpr("id AS a", "root AS b")).withColumnRenamed("node", "id")
    smallest = groups.join(entries.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("smallest"))
    entries = entries.join(links, "id", "left").join(groups.join(smallest, "component"), "id", "left").selectExpr(
        "label", "vector", "copies - 1 + coalesce(links, 0) AS n_links", "coalesce(smallest, first) AS component_id")
    return rows.join(entries, ["label", "vector"], "left").selectExpr(
        "vec_id", "coalesce(n_links, 0) AS n_links", "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
