"""Near-duplicate embeddings by hashing random projections to E8 lattice points.

Each table projects the unit vectors to eight dimensions and moves them to the
nearest point of the E8 lattice, the densest packing there is in eight
dimensions.  Vectors meet in the cell of their own point and in the next nearest
cells, and pairs that met are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.session import ensure_checkpoint_dir


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = 0.95, tables: int = 10, probes: int = 3, cell_width: float = 2.4,
                    seed: int = 11) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``.

    ``id_col`` is a long.  Returns (vec_id, n_links, component_id), one row per
    input row: the number of other vectors linked directly, and the smallest ID
    reachable by links.  Equal directions are compared once and counted as often
    as they occur.  Null and zero vectors, and those with null or non-finite
    components, link with nothing, and vectors of different lengths don't link.

    ``cell_width`` is the spacing of the lattice in units of the distance at the
    threshold, and ``probes`` the number of further cells to look in.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (norm > 0))
    usable = (rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
                  .withColumn("norm", norm).select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("unit")))
    points = usable.groupBy("unit").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))
    members = usable.join(points, "unit").select("vec_id", "point", "copies").checkpoint()
    points = points.select("point", "copies", "unit").checkpoint()

    width = cell_width * float(np.sqrt(2 - 2 * min_cosine))
    cells = points.mapInPandas(lambda parts: _cells(parts, tables, probes, width, seed),
                               "point long, slot int, cell long, home boolean")
    a, b = cells.where("home").alias("a"), cells.alias("b")
    met = (a.join(b, (F.col("a.slot") == F.col("b.slot")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.point") != F.col("b.point")))
            .select(F.least("a.point", "b.point").alias("src"), F.greatest("a.point", "b.point").alias("dst")).distinct())
    cosine = F.aggregate(F.zip_with("src_unit", "dst_unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    side = lambda name: points.select(F.col("point").alias(name), F.col("unit").alias(f"{name}_unit"),
                                      F.col("copies").alias(f"{name}_copies"))
    links = (met.join(side("src"), "src").join(side("dst"), "dst")
                .where((F.size("src_unit") == F.size("dst_unit")) & (cosine >= min_cosine))
                .select("src", "dst", "src_copies", "dst_copies").checkpoint())

    counts = (links.select(F.col("src").alias("point"), F.col("dst_copies").alias("n"))
                   .union(links.select("dst", "src_copies")).groupBy("point").agg(F.sum("n").alias("n")))
    found = (members.join(counts, "point", "left")
                    .join(connected_components(links.select("src", "dst")).withColumnRenamed("node", "point"), "point", "left")
                    .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "point").alias("component_id")))
    rest = rows.where(F.col("vec_id").isNull() | ~F.coalesce(sound, F.lit(False)))
    return found.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Twice the E8 lattice point nearest to each row (eight columns), which is a whole number."""
    whole = _even_sum(x)
    half = _even_sum(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], 2 * whole, 2 * half).astype(np.int64)


def _even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers whose sum is even."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    near[odd, worst] += np.where(x[odd, worst] > near[odd, worst], 1, -1)
    return near


def _neighbours() -> np.ndarray:
    """The 240 shortest steps between lattice points."""
    steps = []
    for i in range(8):
        for j in range(i):
            for a in (1, -1):
                for b in (1, -1):
                    step = np.zeros(8)
                    step[i], step[j] = a, b
                    steps.append(step)
    signs = (np.arange(256)[:, None] >> np.arange(8) & 1) - 0.5
    return np.concatenate((steps, signs[(signs < 0).sum(1) % 2 == 0]))


def _cells(parts: Iterator[pd.DataFrame], tables: int, probes: int, width: float, seed: int) -> Iterator[pd.DataFrame]:
    steps = _neighbours()
    code = np.random.default_rng(seed).integers(1, 2**62, 8) * 2 + 1
    for part in parts:
        for size, rows in part.groupby(part["unit"].map(len)):
            unit = np.stack(rows["unit"].to_numpy())
            random = np.random.default_rng((seed, size))
            for slot in range(tables):
                x = unit @ random.normal(0, 1 / width, (size, 8)) + random.uniform(0, 1, 8)
                home = nearest_lattice_points(x)
                rest = x - home / 2
                # The nearest neighbours of a cell are those in whose direction the vector lies.
                reach = np.argsort(-(rest @ steps.T), axis=1, kind="stable")[:, :probes]
                near = home[:, None, :] + np.rint(2 * steps[reach]).astype(np.int64)
                all_cells = np.concatenate((home[:, None, :], near), axis=1)
                yield pd.DataFrame({"point": np.repeat(rows["point"].to_numpy(), probes + 1), "slot": slot,
                                    "cell": ((all_cells * code).sum(2) + size).ravel(),
                                    "home": np.tile(np.arange(probes + 1) == 0, len(rows))})
