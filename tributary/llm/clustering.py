"""Clusters of vectors around integer centroids.

Components are turned into whole numbers, so sums and distances are exact and
do not depend on the order in which Spark adds them up.  All of it runs in the
JVM: the centroids stand in the plan as literal arrays, array functions give a
vector's distance to each, and 64-odd column sums per cluster make the next
centroids.  Only these sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved, unused

DIMENSIONS, SCALE = 64, 256
CLUSTERS, ROUNDS = 40, 5
#: Larger components are brought down to this, so that every distance fits a long.
LARGEST = 1 << 27


def whole_numbers(column: str = "embedding", scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down."""
    limited = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    return F.transform(column, lambda x: F.floor(limited(x)).cast("long"))


def usable(column: str = "embedding", dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has exactly ``dimensions`` components, all of them finite numbers."""
    infinite = F.lit(float("inf"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != infinite)
    return F.coalesce(F.size(column) == dimensions, F.lit(False)) & F.forall(column, finite)


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; of equally near ones, the first.

    The distance lacks the squared length of the vector itself, which is the
    same for every centroid: |c|^2 - 2xc, summed up from |c|^2.
    """
    choices = []
    for number, centroid in enumerate(centroids):
        factors = ", ".join(f"{-2 * c}L" for c in centroid)
        products = f"zip_with(`{vector}`, array({factors}), (x, c) -> x * c)"
        length = sum(c * c for c in centroid)
        choices.append(f"struct(aggregate({products}, {length}L, (s, p) -> s + p) as distance, {number} as cluster)")
    return F.expr(f"array_min(array({', '.join(choices)}))")


def fit(
    vectors: DataFrame, identity: str = "vec_id", column: str = "embedding", clusters: int = CLUSTERS,
    rounds: int = ROUNDS, seed: int = 2, dimensions: int = DIMENSIONS,
) -> list[list[int]]:
    """Centroids of the usable vectors after so many rounds.

    The first centroids are the vectors whose SHA-256 of ``seed:identity`` is
    smallest; vectors without an identity come last.  Each round moves every
    centroid to the mean of its vectors, rounded down; one without vectors
    stays.  Fewer vectors than ``clusters`` give as many centroids as there are
    vectors, an empty table none.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(identity).cast("string")), 256)
    rows = vectors.where(usable(column, dimensions)).select(draw.alias("draw"), whole_numbers(column).alias("vector"))
    rows = saved(rows, "whole-vectors")
    first = rows.orderBy(F.asc_nulls_last("draw"), "vector").limit(clusters).collect()
    centroids = [list(row["vector"]) for row in first]
    for _ in range(rounds if centroids else 0):
        placed = rows.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
        parts = [F.col("vector")[i].alias(f"v{i}") for i in range(dimensions)]
        sums = placed.select("cluster", *parts).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("count"), *[F.sum(f"v{i}").alias(f"v{i}") for i in range(dimensions)]
        )
        for row in sums.collect():  # a row for each centroid at most
            centroids[row["cluster"]] = [row[f"v{i}"] // row["count"] for i in range(dimensions)]
    return centroids


def assigned(
    vectors: DataFrame, centroids: list[list[int]], column: str = "embedding", dimensions: int = DIMENSIONS
) -> DataFrame:
    """The usable vectors with ``cluster`` and ``distance``, the squared distance to its centroid.

    Vectors of another length, or with a missing or infinite component, have no
    row.  All columns are kept; ``cluster`` and ``distance`` take the place of
    columns of these names.
    """
    kept = vectors.where(usable(column, dimensions))
    if not centroids:
        return kept.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("long")})
    vector, best = unused(vectors, "vector"), unused(vectors, "nearest")
    own = F.aggregate(vector, F.lit(0).cast("long"), lambda s, x: s + x * x)
    found = kept.withColumn(vector, whole_numbers(column)).withColumn(best, nearest(vector, centroids))
    return found.withColumns({"cluster": F.col(best)["cluster"], "distance": F.col(best)["distance"] + own}).drop(vector, best)


def with_inertia(members: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add the sum of distances over the vector's cluster and over all, and its centroid.

    A sum too large for a long is null.
    """
    sums = {r["cluster"]: r["sum"] for r in members.groupBy("cluster").agg(F.try_sum("distance").alias("sum")).collect()}
    total = None if None in sums.values() else sum(sums.values())
    by_cluster = lambda values: F.element_at(F.array(*values), F.col("cluster") + 1)
    if not centroids:
        return members.withColumns({c: F.lit(None).cast(t) for c, t in (("cluster_inertia", "long"), ("inertia", "long"), ("centroid", "array<long>"))})
    return members.withColumns({
        "cluster_inertia": by_cluster([F.lit(sums.get(i)).cast("long") for i in range(len(centroids))]),
        "inertia": F.lit(total if total is not None and total < 1 << 63 else None).cast("long"),
        "centroid": by_cluster([F.expr(f"array({', '.join(f'{c}L' for c in centroid)})") for centroid in centroids]),
    })
