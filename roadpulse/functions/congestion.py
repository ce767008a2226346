"""Congestion index, status label and dashboard colours as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels carried in the data, from free-flowing to jammed.
FLUIDE = "Fluide"
MODERE = "Modere"
EMBOUTEILLAGE = "Embouteillage"
STATUSES = (FLUIDE, MODERE, EMBOUTEILLAGE)

# Default thresholds on the congestion index (percent below free flow).
MODERATE_AT = 20.0
JAM_AT = 50.0

# Map colours (RGBA) and bar-chart colours per status; anything that is not
# a jam or moderate, a null status included, gets the free-flowing colour.
JAM_RGBA = (220, 20, 60, 160)
MODERATE_RGBA = (255, 165, 0, 160)
FREE_RGBA = (34, 139, 34, 160)
JAM_BAR, MODERATE_BAR, FREE_BAR = "red", "orange", "green"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def congestion_index(free_flow="free_flow_speed", current="current_speed") -> Column:
    """Percent by which the current speed falls below free flow.

    ``(free - current) / free * 100`` when free flow is positive, else 0
    (a null free flow included).  Not clamped: faster than free flow gives a
    negative index, a -1 sentinel speed an index above 100.
    """
    free, cur = _col(free_flow), _col(current)
    return (F.when(free > 0, (free - cur) / free * F.lit(100.0))
            .otherwise(F.lit(0.0))).cast("double")


def classify_status(index="congestion_index", moderate: float = MODERATE_AT,
                    jam: float = JAM_AT) -> Column:
    """Free-flowing below ``moderate``, moderate below ``jam``, else jammed.

    A null or NaN index falls through both tests and is labelled a jam.
    """
    idx = _col(index)
    return (F.when(idx < F.lit(float(moderate)), F.lit(FLUIDE))
            .when(idx < F.lit(float(jam)), F.lit(MODERE))
            .otherwise(F.lit(EMBOUTEILLAGE)))


def _rgba(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def status_color(status="status") -> Column:
    """RGBA map colour of a status."""
    st = _col(status)
    return (F.when(st == EMBOUTEILLAGE, _rgba(JAM_RGBA))
            .when(st == MODERE, _rgba(MODERATE_RGBA))
            .otherwise(_rgba(FREE_RGBA)))


def bar_color(status="status") -> Column:
    """Bar-chart colour name of a status."""
    st = _col(status)
    return (F.when(st == EMBOUTEILLAGE, F.lit(JAM_BAR))
            .when(st == MODERE, F.lit(MODERATE_BAR))
            .otherwise(F.lit(FREE_BAR)))


def is_missing(c) -> Column:
    """True for a null or NaN double."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def with_congestion(df, moderate: float = MODERATE_AT, jam: float = JAM_AT):
    """Append ``congestion_index`` and ``status`` to a reading DataFrame."""
    return (df.withColumn("congestion_index", congestion_index())
              .withColumn("status", classify_status("congestion_index", moderate, jam)))
