"""National-grid coordinates: parsing the register's point text and
reprojecting S-JTSK / Krovak (EPSG:5514) points to WGS 84 (EPSG:4326).

The reprojection is written with Spark's built-in trigonometry, so it runs
in generated JVM code with no Python per row. The steps are the inverse
Krovak projection (IOGP Guidance Note 7-2, method 9819) on the Bessel 1841
ellipsoid, a seven-parameter Helmert shift to WGS 84 and the conversion back
to geodetic coordinates. Each step is its own projection so the expression
tree stays linear in the number of iterations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoframe.functions.text import col_

# First "{X:..., Y:...}" block of a point list such as
# "{X:1093518,00, Y:494710,00} {X:1093505,00, Y:494705,00}".
FIRST_BLOCK = r"\{X:[^}]*\}"
X_NUMBER = r"X:([0-9]+,[0-9]+)"
Y_NUMBER = r"Y:([0-9]+,[0-9]+)"


def first_block(c: str | Column) -> Column:
    """The first ``{X:...}`` block of a point list, NULL when there is none."""
    return F.nullif(F.regexp_extract(col_(c), FIRST_BLOCK, 0), F.lit(""))


def _grid_number(block: Column, pattern: str) -> Column:
    text = F.nullif(F.regexp_extract(block, pattern, 1), F.lit(""))
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def first_point(c: str | Column) -> tuple[Column, Column]:
    """X and Y of the first block, each only when written as digits, a comma
    and digits; later blocks are never used."""
    block = first_block(c)
    return _grid_number(block, X_NUMBER), _grid_number(block, Y_NUMBER)


@dataclass(frozen=True)
class Ellipsoid:
    a: float
    inv_f: float

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f


BESSEL_1841 = Ellipsoid(6377397.155, 299.1528128)
WGS84 = Ellipsoid(6378137.0, 298.257223563)


@dataclass(frozen=True)
class Helmert:
    """Position-vector seven-parameter transformation (metres, arc-seconds, ppm)."""

    tx: float
    ty: float
    tz: float
    rx: float
    ry: float
    rz: float
    ds_ppm: float


# EPSG:1623, S-JTSK to WGS 84 (1).
SJTSK_TO_WGS84 = Helmert(570.8, 85.7, 462.8, 4.998, 1.587, 5.261, 3.56)


def _dms(d: float, m: float = 0.0, s: float = 0.0) -> float:
    return math.radians(d + m / 60.0 + s / 3600.0)


@dataclass(frozen=True)
class Krovak:
    """Krovak projection constants for S-JTSK on Bessel 1841."""

    lat_c: float = _dms(49, 30)
    lon_0: float = _dms(24, 50)
    alpha_c: float = _dms(30, 17, 17.30311)
    lat_p: float = _dms(78, 30)
    k_p: float = 0.9999
    ellipsoid: Ellipsoid = BESSEL_1841

    def derived(self) -> dict[str, float]:
        e2 = self.ellipsoid.e2
        e = math.sqrt(e2)
        s = math.sin(self.lat_c)
        a_ = self.ellipsoid.a * math.sqrt(1 - e2) / (1 - e2 * s * s)
        b = math.sqrt(1 + e2 * math.cos(self.lat_c) ** 4 / (1 - e2))
        g0 = math.asin(s / b)
        t0 = (
            math.tan(math.pi / 4 + g0 / 2)
            * ((1 + e * s) / (1 - e * s)) ** (e * b / 2)
            / math.tan(math.pi / 4 + self.lat_c / 2) ** b
        )
        n = math.sin(self.lat_p)
        r0 = self.k_p * a_ / math.tan(self.lat_p)
        return {"e": e, "B": b, "t0": t0, "n": n, "r0": r0}


def _stage(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def reproject_krovak(
    df: DataFrame,
    southing: str,
    westing: str,
    lat_col: str = "lat",
    long_col: str = "long",
    projection: Krovak = Krovak(),
    shift: Helmert = SJTSK_TO_WGS84,
    target: Ellipsoid = WGS84,
    iterations: int = 5,
) -> DataFrame:
    """Add WGS 84 latitude and longitude (degrees) of Krovak points.

    ``southing`` and ``westing`` are the Krovak X and Y (positive, metres);
    the EPSG:5514 point is then (easting, northing) = (-westing, -southing).
    A NULL input, or a result that is not finite, gives NULL in both outputs.
    """
    k = projection.derived()
    e, b, t0, n, r0 = k["e"], k["B"], k["t0"], k["n"], k["r0"]
    p = "__krovak_"
    x, y = F.col(southing).cast("double"), F.col(westing).cast("double")

    out = _stage(df, {
        p + "r": F.nullif(F.sqrt(x * x + y * y), F.lit(0.0)),
        p + "d": F.atan2(y, x) / F.lit(n),
    })
    tan_p = math.tan(math.pi / 4 + projection.lat_p / 2)
    out = _stage(out, {
        p + "t": F.lit(2.0) * (
            F.atan(F.pow(F.try_divide(F.lit(r0), F.col(p + "r")), F.lit(1.0 / n)) * F.lit(tan_p))
            - F.lit(math.pi / 4)
        ),
    })
    ca, sa = math.cos(projection.alpha_c), math.sin(projection.alpha_c)
    t, d = F.col(p + "t"), F.col(p + "d")
    out = _stage(out, {p + "u": F.asin(F.lit(ca) * F.sin(t) - F.lit(sa) * F.cos(t) * F.cos(d))})
    u = F.col(p + "u")
    out = _stage(out, {
        p + "v": F.asin(F.try_divide(F.cos(t) * F.sin(d), F.cos(u))),
        p + "q": F.lit(t0 ** (-1.0 / b)) * F.pow(F.tan(u / 2 + F.lit(math.pi / 4)), F.lit(1.0 / b)),
        p + "phi": u,
    })
    for _ in range(iterations):
        sphi = F.sin(F.col(p + "phi"))
        ratio = (F.lit(1.0) + F.lit(e) * sphi) / (F.lit(1.0) - F.lit(e) * sphi)
        out = _stage(out, {
            p + "phi": F.lit(2.0) * (
                F.atan(F.col(p + "q") * F.pow(ratio, F.lit(e / 2))) - F.lit(math.pi / 4)
            ),
        })
    out = _stage(out, {p + "lam": F.lit(projection.lon_0) - F.col(p + "v") / F.lit(b)})

    # Geodetic (Bessel, height 0) to geocentric.
    src = projection.ellipsoid
    phi, lam = F.col(p + "phi"), F.col(p + "lam")
    out = _stage(out, {p + "nu": F.lit(src.a) / F.sqrt(F.lit(1.0) - F.lit(src.e2) * F.sin(phi) * F.sin(phi))})
    nu = F.col(p + "nu")
    out = _stage(out, {
        p + "gx": nu * F.cos(phi) * F.cos(lam),
        p + "gy": nu * F.cos(phi) * F.sin(lam),
        p + "gz": nu * F.lit(1.0 - src.e2) * F.sin(phi),
    })

    # Position-vector Helmert shift.
    arc = math.pi / (180.0 * 3600.0)
    rx, ry, rz = shift.rx * arc, shift.ry * arc, shift.rz * arc
    m = 1.0 + shift.ds_ppm * 1e-6
    gx, gy, gz = F.col(p + "gx"), F.col(p + "gy"), F.col(p + "gz")
    out = _stage(out, {
        p + "wx": F.lit(shift.tx) + F.lit(m) * (gx - F.lit(rz) * gy + F.lit(ry) * gz),
        p + "wy": F.lit(shift.ty) + F.lit(m) * (F.lit(rz) * gx + gy - F.lit(rx) * gz),
        p + "wz": F.lit(shift.tz) + F.lit(m) * (F.lit(-ry) * gx + F.lit(rx) * gy + gz),
    })

    # Geocentric to geodetic on the target ellipsoid.
    wx, wy, wz = F.col(p + "wx"), F.col(p + "wy"), F.col(p + "wz")
    out = _stage(out, {p + "pp": F.sqrt(wx * wx + wy * wy), p + "lon": F.atan2(wy, wx)})
    pp = F.col(p + "pp")
    out = _stage(out, {p + "lat": F.atan2(wz, pp * F.lit(1.0 - target.e2))})
    for _ in range(iterations):
        lat = F.col(p + "lat")
        s = F.sin(lat)
        nu_t = F.lit(target.a) / F.sqrt(F.lit(1.0) - F.lit(target.e2) * s * s)
        out = _stage(out, {p + "lat": F.atan2(wz + F.lit(target.e2) * nu_t * s, pp)})

    def finite(c: Column) -> Column:
        ok = x.isNotNull() & y.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        return F.when(ok, c)

    out = _stage(out, {
        lat_col: finite(F.degrees(F.col(p + "lat"))),
        long_col: finite(F.degrees(F.col(p + "lon"))),
    })
    return out.drop(*[c for c in out.columns if c.startswith(p)])
