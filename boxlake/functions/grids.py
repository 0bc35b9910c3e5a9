"""Fixed parameter grids of the COCO box evaluation and the F1 sweep.

The values are computed the way the standard evaluation computes them, in
double arithmetic, so comparisons against them agree to the last bit.
"""

from __future__ import annotations

import numpy as np

# IoU levels 0.50, 0.55, ..., 0.95 (numpy linspace; the ninth is 0.8999999999999999).
IOU_LEVELS = [float(v) for v in np.linspace(0.5, 0.95, int(np.round((0.95 - 0.5) / 0.05)) + 1)]

# Matching compares against min(level, 1 - 1e-10).
IOU_MATCH_LEVELS = [min(v, 1 - 1e-10) for v in IOU_LEVELS]

# 101 recall points i * 0.01.
RECALL_POINTS = [float(v) for v in np.linspace(0.0, 1.00, int(np.round((1.00 - 0.0) / 0.01)) + 1)]

# Detection caps per image and class.
MAX_DETS = [1, 10, 100]

# Area ranges, closed at both ends.
AREA_NAMES = ["all", "small", "medium", "large"]
AREA_BOUNDS = [(0.0, 1e10), (0.0, 32.0 ** 2), (32.0 ** 2, 96.0 ** 2), (96.0 ** 2, 1e10)]

# Machine epsilon added to precision denominators.
EPS = float(np.spacing(1))

# F1 sweep thresholds 0.05 + i * 0.05 for i = 0 .. 17.
F1_THRESHOLDS = [0.05 + i * 0.05 for i in range(18)]
