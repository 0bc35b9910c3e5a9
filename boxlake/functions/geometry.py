"""Box geometry as Spark column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_WIDTH = 1280
FRAME_HEIGHT = 720

# COCO area ranges (closed at both ends), in pixels squared.
AREA_RANGES = [("all", 0.0, 1e10), ("small", 0.0, 1024.0), ("medium", 1024.0, 9216.0), ("large", 9216.0, 1e10)]


def bbox_parts(bbox: str | Column, prefix: str = "") -> dict[str, Column]:
    """Split a COCO ``[x, y, w, h]`` array into four named columns."""
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    return {f"{prefix}{n}": F.get(b, i) for i, n in enumerate(("x", "y", "w", "h"))}


def iou(ax: Column, ay: Column, aw: Column, ah: Column,
        bx: Column, by: Column, bw: Column, bh: Column) -> Column:
    """Intersection over union of two ``xywh`` boxes, 0 when the union is not positive."""
    iw = F.greatest(F.lit(0.0), F.least(ax + aw, bx + bw) - F.greatest(ax, bx))
    ih = F.greatest(F.lit(0.0), F.least(ay + ah, by + bh) - F.greatest(ay, by))
    inter = iw * ih
    union = aw * ah + bw * bh - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def intersection(ax: Column, ay: Column, aw: Column, ah: Column,
                 bx: Column, by: Column, bw: Column, bh: Column) -> Column:
    iw = F.greatest(F.lit(0.0), F.least(ax + aw, bx + bw) - F.greatest(ax, bx))
    ih = F.greatest(F.lit(0.0), F.least(ay + ah, by + bh) - F.greatest(ay, by))
    return iw * ih


def size_bucket(area: Column) -> Column:
    """'small' below 1024, 'medium' below 9216, else 'large'; null area stays null."""
    return (F.when(area.isNull(), F.lit(None).cast("string"))
            .when(area < 1024, "small").when(area < 9216, "medium").otherwise("large"))


def safe_div(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null (safe under ANSI)."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)
