"""Map placement, jitter and heat grid on hand-written hotspots."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import geo

HOT_SCHEMA = "incident_id string, district_name string, severity_weight int, lat decimal(10,8), lon decimal(11,8)"


@pytest.fixture()
def centroids(spark):
    return spark.createDataFrame(
        [(1, "Quận 1", 10.7769, 106.7009), (2, "Quận 10", 10.7679, 106.6668), (3, "Bình Thạnh", 10.8106, 106.7091)],
        "ordinal int, name string, lat double, lon double",
    )


@pytest.fixture()
def hotspots(spark):
    return spark.createDataFrame(
        [
            ("a1", "Quận 1", 9, Decimal("10.78"), Decimal("106.70")),
            ("a3", "Quận 10", 7, None, None),
            ("a4", "Quận Bình Thạnh", 3, None, None),
            ("a7", "", 9, Decimal("0"), Decimal("0")),
            ("a8", None, 1, None, None),
            ("a9", "Quận 1", None, Decimal("10.5"), None),
        ],
        HOT_SCHEMA,
    )


def test_first_and_longest_match(spark, hotspots, centroids):
    first = {r.incident_id: r for r in geo.geocode_fallback(hotspots, centroids).collect()}
    assert (first["a1"].placement, first["a1"].base_lat, first["a1"].base_lon) == ("own", 10.78, 106.70)
    assert (first["a3"].placement, first["a3"].base_lat) == ("centroid", 10.7769)
    assert (first["a4"].placement, first["a4"].base_lat) == ("centroid", 10.8106)
    assert (first["a7"].placement, first["a7"].base_lat, first["a7"].base_lon) == ("default", 10.7769, 106.6923)
    assert first["a8"].placement == "default"
    assert first["a9"].placement == "centroid"
    longest = {r.incident_id: r for r in geo.geocode_fallback(hotspots, centroids, geo.LONGEST_MATCH).collect()}
    assert longest["a3"].base_lat == 10.7679
    assert longest["a1"].placement == "own"


def test_jitter_is_bounded_and_repeatable(spark, hotspots, centroids):
    base = geo.geocode_fallback(hotspots, centroids)
    one = {r.incident_id: r for r in geo.jitter_positions(base).collect()}
    other = {r.incident_id: r for r in geo.jitter_positions(base.repartition(3, "incident_id")).collect()}
    bases = {r.incident_id: r for r in base.collect()}
    for key, row in one.items():
        assert (row.lat, row.lon) == (other[key].lat, other[key].lon)
        if row.placement == "centroid":
            assert abs(row.lat - bases[key].base_lat) <= 0.015
            assert abs(row.lon - bases[key].base_lon) <= 0.015
        else:
            assert (row.lat, row.lon) == (bases[key].base_lat, bases[key].base_lon)
    assert one["a3"].lat != one["a9"].lat


def test_heat_grid_cells_are_exact(spark, centroids):
    edge = spark.createDataFrame(
        [("p1", "x", 2, Decimal("16.07000000"), Decimal("108.20000000")), ("p2", "x", None, Decimal("16.07999999"), Decimal("108.20999999"))],
        HOT_SCHEMA,
    )
    rows = geo.heatmap_grid(edge, centroids).collect()
    assert [(r.cell_lat, r.cell_lon, r.incidents, r.total_severity) for r in rows] == [(1607, 10820, 2, 2)]


def test_map_layer_keeps_every_hotspot(spark, hotspots, centroids):
    placed = geo.map_layer(hotspots, centroids)
    assert placed.count() == hotspots.count()
    assert placed.where(F.col("lat").isNull() | F.col("lon").isNull()).count() == 0


def test_substring_pairs_equal_a_brute_force_check(spark):
    from wardwatch.operators.substring import substring_pairs

    # Made-up names, including short, decomposed and padded forms.
    names = ["Quận 1", "Quận 10", "Quận 1, TP. X", "Q.7", "Hòa Vinh Đông", "Hòa Vinh", "Quận 1", "a", "ab", None, ""]
    patterns = ["Quận 1", "Q", "ab", "a", "Vinh", "quận 1", "", None, "Hòa Vinh Đông", "1,"]
    texts = spark.createDataFrame([(n,) for n in names], "name string")
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    got = sorted(tuple(r) for r in substring_pairs(texts, "name", pats, "pattern").collect())
    want = sorted(
        {(n, p) for n in names for p in patterns if n is not None and p and p in n}
    )
    assert got == want
