"""The nearest other rows of every row on the globe.

Rows at one spot are merged into a place, and places hang in a tree of cells that are cut up
until few places are left in each, so dense towns get small cells and empty country large ones.  Cells
are cubes around the globe's surface; unlike cells of degrees, they need no special case at the poles or the
180th meridian.

The search goes down the tree from the root for all places together.  Every cell has a list of cells that
may hold its neighbours.  In each round both are replaced by their parts, and those that are farther
away than enough nearer rows go.  A list stays short at every depth, so the work grows with the number of
places, and the number of rounds with the density of the densest spot only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_k_per_group
from tidemark.session import materialize

EARTH_RADIUS_METRES = 6_371_000
LEAF_PLACES = 8
MAX_DEPTH = 24  # cells of less than a metre
STEP = 2
AXES = ("x", "y", "z")


def metres_between(lat: Column, lon: Column, near_lat: Column, near_lon: Column) -> Column:
    """Great-circle distance in whole metres."""
    lat, lon, near_lat, near_lon = map(F.radians, (lat, lon, near_lat, near_lon))
    chord = F.pow(F.sin((near_lat - lat) / 2), 2) + F.cos(lat) * F.cos(near_lat) * F.pow(F.sin((near_lon - lon) / 2), 2)
    return F.round(2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")


def _cell(depth: int) -> Column:
    """The cell of a place at ``depth``, where the cube around the globe is cut in ``2 ** depth`` along each axis."""
    def index(axis: str) -> Column:
        finest = F.least(F.floor((F.col(axis) + 1) * 2 ** (MAX_DEPTH - 1)), F.lit(2**MAX_DEPTH - 1))
        return F.shiftright(finest, MAX_DEPTH - depth).alias(axis)

    return F.struct(F.lit(depth).alias("depth"), *map(index, AXES))


def _tree(places: DataFrame) -> DataFrame:
    """``cell, above, n_rows, splits, low, high``: every cell with the one it is part of and the box around its places.

    Cells that aren't cut up are part of themselves, too.
    """
    cells = F.explode(F.array(*[_cell(depth) for depth in range(0, MAX_DEPTH + 1, STEP)]))
    found = places.select(cells.alias("cell"), F.size("ids").alias("n"), *AXES).groupBy("cell").agg(
        F.count(F.lit(1)).alias("places"), F.sum("n").alias("n_rows"),
        F.struct(*[F.min(a).alias(a) for a in AXES]).alias("low"), F.struct(*[F.max(a).alias(a) for a in AXES]).alias("high"),
    )
    above = F.struct((F.col("cell.depth") - STEP).alias("depth"), *[F.shiftright(f"cell.{a}", STEP).alias(a) for a in AXES])
    found = found.withColumn("above", above).withColumn("beside", F.sum("places").over(Window.partitionBy("above")))
    used = found.where((F.col("cell.depth") == 0) | (F.col("beside") > LEAF_PLACES))
    splits = (F.col("places") > LEAF_PLACES) & (F.col("cell.depth") < MAX_DEPTH)
    both = F.when(splits, F.array("above")).otherwise(F.array("above", "cell"))
    return used.select("cell", F.explode(both).alias("above"), "n_rows", splits.alias("splits"), "low", "high")


def _gap(squares: list[Column]) -> Column:
    return F.sqrt(reduce(Column.__add__, squares))


def _still_near(pairs: DataFrame, k: int) -> DataFrame:
    """Pairs of cells ``q`` and ``c`` without those where ``k`` rows are surely nearer to all of ``q`` than any of ``c``.

    Distances are straight lines through a globe of radius 1.  A metre is added, since rows whose distances round to
    the same metre are tied.
    """
    least = _gap([F.pow(F.greatest(F.lit(0.0), F.col(f"c.low.{a}") - F.col(f"q.high.{a}"), F.col(f"q.low.{a}") - F.col(f"c.high.{a}")), 2) for a in AXES])
    most = _gap([F.pow(F.greatest(F.col(f"c.high.{a}") - F.col(f"q.low.{a}"), F.col(f"q.high.{a}") - F.col(f"c.low.{a}")), 2) for a in AXES])
    of_q = Window.partitionBy("q.cell")
    measured = pairs.withColumns({"least": least, "most": most})
    measured = measured.withColumn("rows_within", F.sum("c.n_rows").over(of_q.orderBy("most")))
    enough = F.min(F.when(F.col("rows_within") >= k, F.col("most"))).over(of_q)
    near = measured.withColumn("enough", enough).where(F.col("enough").isNull() | (F.col("least") <= F.col("enough") + 1.001 / EARTH_RADIUS_METRES))
    return near.select("q", "c", F.max(F.col("q.splits") | F.col("c.splits")).over(of_q).alias("open"))


def _leaf_pairs(tree: DataFrame, k: int) -> DataFrame:
    """``cell, near_cell``: for every cell that isn't cut up, those that may hold the ``k`` nearest rows of its places."""
    node = F.struct("cell", "n_rows", "splits", "low", "high")
    root = tree.where("cell.depth = 0 and above.depth < 0").select(node.alias("q"), node.alias("c"))
    pairs, done = materialize(root.withColumn("open", F.lit(True))), []
    while not pairs.isEmpty():
        searching, near = (tree.select(F.col("above").alias(f"{side}_above"), node.alias(f"{side}_part")) for side in "qc")
        parts = pairs.join(searching, F.col("q.cell") == F.col("q_above")).join(near, F.col("c.cell") == F.col("c_above"))
        found = materialize(_still_near(parts.select(F.col("q_part").alias("q"), F.col("c_part").alias("c")), k))
        done.append(found.where("not open").select(F.col("q.cell").alias("cell"), F.col("c.cell").alias("near_cell")))
        pairs = found.where("open")
    return reduce(DataFrame.unionByName, done) if done else pairs.select(F.col("q.cell").alias("cell"), F.col("c.cell").alias("near_cell"))


def nearest_rows(rows: DataFrame, k: int) -> DataFrame:
    """``id, rank, near_id, metres``: the ``k`` other rows nearest to each, ties going to the smallest id.

    ``rows`` has unique ids in ``id`` and degrees in ``lat`` and ``lon``.  Rows without an id or without coordinates on the globe
    are left out.  A row has fewer than ``k`` neighbours only if there are no more rows.
    """
    on_globe = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & F.col("id").isNotNull()
    rows = materialize(rows.select("id", F.col("lat").cast("double"), F.col("lon").cast("double")).where(on_globe))
    # Of many rows at one spot, only the first ones can be among anyone's nearest.
    firsts = top_k_per_group(rows, ["lat", "lon"], [F.asc("id")], k + 1)
    lat, lon = F.radians("lat"), F.radians("lon")
    places = materialize(firsts.groupBy("lat", "lon").agg(F.collect_list("id").alias("ids")).withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    tree = materialize(_tree(places))

    cells = F.explode(F.array(*[_cell(depth) for depth in range(0, MAX_DEPTH + 1, STEP)]))
    leaves = tree.where("not splits").select("cell").distinct()
    members = materialize(places.select(cells.alias("cell"), "lat", "lon", "ids").join(leaves, "cell"))
    near = members.select(F.col("cell").alias("near_cell"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), F.col("ids").alias("near_ids"))
    # A row counts itself among the nearest of its place, hence one more.
    compared = _leaf_pairs(tree, k + 1).join(members, "cell").join(near, "near_cell")
    metres = metres_between(*map(F.col, ("lat", "lon", "near_lat", "near_lon")))
    ranked = top_k_per_group(compared.select("lat", "lon", metres.alias("metres"), F.explode("near_ids").alias("near_id")), ["lat", "lon"], [F.asc("metres"), F.asc("near_id")], k + 1)
    around = ranked.groupBy("lat", "lon").agg(F.sort_array(F.collect_list(F.struct("metres", "near_id"))).alias("around"))
    others = F.slice(F.filter("around", lambda x: x["near_id"] != F.col("id")), 1, k)
    found = rows.join(around, ["lat", "lon"]).select("id", F.posexplode(others).alias("place", "near"))
    return found.select("id", (F.col("place") + 1).alias("rank"), "near.near_id", "near.metres")
