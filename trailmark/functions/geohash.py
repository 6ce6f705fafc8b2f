"""Geohash cells as native column arithmetic.

A 5-character geohash holds 25 bits: 13 for longitude and 12 for latitude,
interleaved starting with longitude.  Both axes then have cells 45/1024
degrees wide, so the bisection result equals an integer quantisation; the
quantised index is corrected against exact cell boundaries so that values on
a boundary go up, as bisection sends them.

The work is staged over several projections (quantised axes, then the
interleaved code, then the characters): Spark keeps projections apart when
merging them would copy non-trivial expressions, so each stage is computed
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-32 alphabet of geohash characters.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_CELL = 45.0 / 1024.0  # cell width in degrees on both axes at 5 characters


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_geohash(df: DataFrame, lat: str | Column, lng: str | Column, out: str = "geohash",
                 when: Column | None = None) -> DataFrame:
    """Add the standard 5-character geohash of (lat, lng) as ``out``.

    NULL when either coordinate is NULL or ``when`` is false.  Values outside
    [-90, 90] / [-180, 180] fall in the edge cells, as bisection would put
    them.
    """
    lat_c, lng_c = _as_col(lat), _as_col(lng)
    ok = lat_c.isNotNull() & lng_c.isNotNull()
    if when is not None:
        ok = ok & when
    tmp = ["_gh_ok", "_gh_x", "_gh_y", "_gh_ex", "_gh_ey", "_gh_qx", "_gh_qy"]
    x = df.select("*", ok.alias("_gh_ok"))
    x = x.select("*", F.when(F.col("_gh_ok"), lng_c).alias("_gh_x"),
                 F.when(F.col("_gh_ok"), lat_c).alias("_gh_y"))
    x = x.select("*", *[F.floor((F.col(f"_gh_{a}") - F.lit(low)) / F.lit(_CELL)).cast("long").alias(f"_gh_e{a}")
                        for a, low in (("x", -180.0), ("y", -90.0))])
    quantised = []
    for a, low, bits in (("x", -180.0, 13), ("y", -90.0, 12)):
        v, est = F.col(f"_gh_{a}"), F.col(f"_gh_e{a}")
        fixed = (F.when(v >= (est + 1) * F.lit(_CELL) + F.lit(low), est + 1)
                 .when(v < est * F.lit(_CELL) + F.lit(low), est - 1)
                 .otherwise(est))
        quantised.append(F.least(F.greatest(fixed, F.lit(0)), F.lit((1 << bits) - 1)).alias(f"_gh_q{a}"))
    x = x.select("*", *quantised)
    qx, qy = F.col("_gh_qx"), F.col("_gh_qy")
    chars = []
    for i in range(5):
        # Bits 5i .. 5i+4 of the interleaved code: even positions come from
        # longitude, odd ones from latitude.
        index = None
        for k in range(5):
            j = 5 * i + k
            src, shift = (qx, 12 - j // 2) if j % 2 == 0 else (qy, 11 - j // 2)
            term = F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), 4 - k)
            index = term if index is None else index.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (index + 1).cast("int"), 1))
    x = x.select("*", F.when(F.col("_gh_ok"), F.concat(*chars)).alias(out))
    return x.drop(*tmp)


def valid_position(lat: str | Column, lng: str | Column) -> Column:
    """Non-null coordinates within [-90, 90] and [-180, 180]."""
    lat_c, lng_c = _as_col(lat), _as_col(lng)
    return (lat_c.isNotNull() & lng_c.isNotNull() & lat_c.between(-90.0, 90.0)
            & lng_c.between(-180.0, 180.0))
