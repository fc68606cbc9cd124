"""Map placement of hotspots and the heat-map grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.substring import substring_pairs
from wardwatch.session import scratch_root

# Map point used when neither own coordinates nor a centroid apply.
DEFAULT_LAT = "10.7769"
DEFAULT_LON = "106.6923"
POSITION_TYPE = "decimal(20,10)"

OWN, CENTROID, DEFAULT = "own", "centroid", "default"
FIRST_MATCH, LONGEST_MATCH = "first", "longest"

JITTER_WIDTH = 0.03
CELL_DEGREES = "0.01"


def _centroid_lookup(hotspots: DataFrame, centroids: DataFrame, match: str) -> DataFrame:
    """Chosen centroid per distinct district name.

    Only distinct names meet the centroid list, through an exact substring
    index join; the result is one row per name and is joined back by equality.
    """
    lookup = centroids.select(
        F.col("name").alias("_c_name"),
        F.col("ordinal").alias("_c_ordinal"),
        F.col("lat").alias("_c_lat"),
        F.col("lon").alias("_c_lon"),
    )
    pairs = substring_pairs(hotspots, "district_name", lookup, "_c_name")
    if match == LONGEST_MATCH:
        # Longest name first, then the lowest ordinal.
        rank = F.struct(-F.char_length(F.col("_c_name")), F.col("_c_ordinal"))
    elif match == FIRST_MATCH:
        rank = F.struct(F.col("_c_ordinal"))
    else:
        raise ValueError(f"unknown centroid match rule {match!r}")
    best = F.min_by(F.struct("_c_lat", "_c_lon"), rank)
    return pairs.groupBy("district_name").agg(best.alias("_centroid")).select(
        "district_name",
        F.col("_centroid._c_lat").alias("_c_lat"),
        F.col("_centroid._c_lon").alias("_c_lon"),
    )


def _has_position(lat: Column, lon: Column) -> Column:
    """Both coordinates set and non-zero; a zero counts as missing."""
    return lat.isNotNull() & lon.isNotNull() & (lat != F.lit(0)) & (lon != F.lit(0))


def geocode(
    hotspots: DataFrame,
    centroids: DataFrame,
    match: str = FIRST_MATCH,
    default: tuple[str, str] = (DEFAULT_LAT, DEFAULT_LON),
) -> DataFrame:
    """Add placement and exact decimal base positions ``base_lat_dec``/``base_lon_dec``.

    ``default`` is the map point (as decimal text) for hotspots with neither
    own coordinates nor a matching centroid.
    """
    default_lat, default_lon = default
    # Stored first: Spark then knows how small it is and need not shuffle the hotspots.
    lookup_path = f"{scratch_root(hotspots.sparkSession, 'centroids')}/lookup"
    _centroid_lookup(hotspots, centroids, match).write.parquet(lookup_path)
    located = hotspots.join(hotspots.sparkSession.read.parquet(lookup_path), "district_name", "left")
    own = _has_position(F.col("lat"), F.col("lon"))
    centroid = F.col("_c_lat").isNotNull()
    # A centroid's double is read in its shortest decimal form.
    centroid_lat = F.col("_c_lat").cast("string").cast(POSITION_TYPE)
    centroid_lon = F.col("_c_lon").cast("string").cast(POSITION_TYPE)
    return (
        located.withColumn(
            "placement",
            F.when(own, F.lit(OWN)).when(centroid, F.lit(CENTROID)).otherwise(F.lit(DEFAULT)),
        )
        .withColumn(
            "base_lat_dec",
            F.when(own, F.col("lat").cast(POSITION_TYPE))
            .when(centroid, centroid_lat)
            .otherwise(F.lit(default_lat).cast(POSITION_TYPE)),
        )
        .withColumn(
            "base_lon_dec",
            F.when(own, F.col("lon").cast(POSITION_TYPE))
            .when(centroid, centroid_lon)
            .otherwise(F.lit(default_lon).cast(POSITION_TYPE)),
        )
        .drop("_c_lat", "_c_lon")
    )


def geocode_fallback(
    hotspots: DataFrame,
    centroids: DataFrame,
    match: str = FIRST_MATCH,
    default: tuple[str, str] = (DEFAULT_LAT, DEFAULT_LON),
) -> DataFrame:
    """Base map position per hotspot: own, else centroid, else default."""
    return geocode(hotspots, centroids, match, default).select(
        "incident_id",
        "district_name",
        "placement",
        F.col("base_lat_dec").cast("double").alias("base_lat"),
        F.col("base_lon_dec").cast("double").alias("base_lon"),
    )


def _unit_hash(incident_id: Column, axis: str) -> Column:
    """A number in [0, 1) fixed by the incident id and the axis."""
    digest = F.md5(F.concat_ws("|", F.coalesce(incident_id, F.lit("")), F.lit(axis)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def jitter_positions(geocoded: DataFrame, width: float = JITTER_WIDTH) -> DataFrame:
    """Move centroid placements by a repeatable offset within +-width/2 per axis."""
    centroid = F.col("placement") == F.lit(CENTROID)
    lat_offset = (_unit_hash(F.col("incident_id"), "lat") - F.lit(0.5)) * F.lit(width)
    lon_offset = (_unit_hash(F.col("incident_id"), "lon") - F.lit(0.5)) * F.lit(width)
    return geocoded.withColumn(
        "lat", F.when(centroid, F.col("base_lat") + lat_offset).otherwise(F.col("base_lat"))
    ).withColumn("lon", F.when(centroid, F.col("base_lon") + lon_offset).otherwise(F.col("base_lon")))


def map_layer(hotspots: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every hotspot placed on the map with jitter around centroids."""
    placed = geocode(hotspots, centroids).withColumn("base_lat", F.col("base_lat_dec").cast("double")).withColumn(
        "base_lon", F.col("base_lon_dec").cast("double")
    )
    return jitter_positions(placed.drop("lat", "lon")).select(
        "incident_id", "district_name", "severity_weight", "placement", "lat", "lon"
    )


def heatmap_grid(hotspots: DataFrame, centroids: DataFrame, cell_degrees: str = CELL_DEGREES) -> DataFrame:
    """Count and summed severity per grid cell of unjittered base positions.

    Cells are computed on exact decimals so that a point on a cell edge never
    falls into the neighbouring cell through binary rounding.
    """
    cell = F.lit(cell_degrees).cast("decimal(10,4)")
    return (
        geocode(hotspots, centroids)
        .withColumn("cell_lat", F.floor(F.col("base_lat_dec") / cell).cast("bigint"))
        .withColumn("cell_lon", F.floor(F.col("base_lon_dec") / cell).cast("bigint"))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("severity_weight").cast("bigint").alias("total_severity"),
        )
    )


def placement_coverage(hotspots: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per district name: hotspots placed by own coordinates, a centroid or the default.

    A map-quality figure: districts whose incidents mostly fall back to a
    centroid or the default point need better coordinates upstream.
    """
    placed = geocode(hotspots, centroids)
    return placed.groupBy("district_name").agg(
        F.count(F.lit(1)).alias("hotspots"),
        F.count_if(F.col("placement") == F.lit(OWN)).alias("own"),
        F.count_if(F.col("placement") == F.lit(CENTROID)).alias("centroid"),
        F.count_if(F.col("placement") == F.lit(DEFAULT)).alias("fallback_default"),
    )
