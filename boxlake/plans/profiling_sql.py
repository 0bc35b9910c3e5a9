"""Reference SQL (DuckDB dialect) for the profiling and anomaly jobs.

Each constant states one job's result over the tables registered as views
under their own names; tests run it and compare with the Spark job.
"""

# The flat box table every profiling query starts from.
_BOXES = """
WITH lab AS (
    SELECT split, frame_pos, name, unnest(labels) AS l, generate_subscripts(labels, 1) - 1 AS label_pos
    FROM frames WHERE labels IS NOT NULL
), bx AS (
    SELECT split, frame_pos, CAST(label_pos AS INTEGER) AS label_pos,
           split || '_' || CAST(frame_pos AS VARCHAR) AS image_id, name AS file_name,
           coalesce(l.category, 'unknown') AS category_name, coalesce(l.id, -1) AS annotation_id,
           l.box2d.x1 AS bbox_x, l.box2d.y1 AS bbox_y,
           greatest(l.box2d.x2 - l.box2d.x1, 0.0) AS bbox_w, greatest(l.box2d.y2 - l.box2d.y1, 0.0) AS bbox_h
    FROM lab WHERE l.box2d IS NOT NULL
), boxes AS (
    SELECT *, bbox_w * bbox_h AS area,
           CASE WHEN bbox_h > 0 THEN bbox_w / bbox_h ELSE 0.0 END AS aspect_ratio,
           bbox_x + bbox_w / 2 AS center_x, bbox_y + bbox_h / 2 AS center_y
    FROM bx
)
"""

PROFILE_BOXES = _BOXES + """
SELECT split, frame_pos, label_pos, image_id, file_name, category_name, annotation_id, bbox_x, bbox_y,
       bbox_w, bbox_h, area, aspect_ratio, center_x, center_y, center_x / 1280.0 AS norm_center_x,
       center_y / 720.0 AS norm_center_y
FROM boxes
"""

FRAME_RECORDS = """
SELECT split, frame_pos, name,
       coalesce(attributes['weather'], 'unknown') AS weather, coalesce(attributes['scene'], 'unknown') AS scene,
       coalesce(attributes['timeofday'], 'unknown') AS timeofday,
       CAST(coalesce(len(labels), 0) AS INTEGER) AS n_labels,
       CAST(coalesce(len(list_filter(labels, lambda x: x.box2d IS NOT NULL)), 0) AS INTEGER) AS n_boxes,
       CAST(coalesce(len(list_filter(labels, lambda x: x.poly2d IS NOT NULL)), 0) AS INTEGER) AS n_polygons
FROM frames
"""

BOX_COUNTS_BY_SCOPE = _BOXES + """
SELECT 'all' AS scope, count(DISTINCT image_id) AS n_images, count(*) AS n_boxes,
       count(DISTINCT category_name) AS n_classes FROM boxes
UNION ALL
SELECT split, count(DISTINCT image_id), count(*), count(DISTINCT category_name) FROM boxes GROUP BY split
"""

SORTED_CLASS_NAMES = _BOXES + """
SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT category_name FROM boxes)
"""

CLASS_COUNTS_BY_SPLIT = _BOXES + """
SELECT category_name, n_train, n_val, n_train + n_val AS n_total,
       CAST(row_number() OVER (ORDER BY n_train + n_val, category_name) AS INTEGER) AS ordinal
FROM (SELECT category_name, count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'val') AS n_val
      FROM boxes GROUP BY category_name)
"""

CENTRE_GRID_COUNTS = _BOXES + """
, cells AS (
    SELECT category_name, CAST(least(floor(center_x / 20), 63) AS INTEGER) AS cell_x,
           CAST(least(floor(center_y / 20), 35) AS INTEGER) AS cell_y
    FROM boxes WHERE center_x BETWEEN 0 AND 1280 AND center_y BETWEEN 0 AND 720
)
SELECT 'all' AS scope, cell_x, cell_y, count(*) AS n FROM cells GROUP BY cell_x, cell_y
UNION ALL
SELECT category_name, cell_x, cell_y, count(*) FROM cells GROUP BY category_name, cell_x, cell_y
"""

BOXES_PER_IMAGE_CDF = _BOXES + """
, per AS (SELECT split, image_id, count(*) AS n_boxes FROM boxes GROUP BY split, image_id),
freq AS (SELECT split, n_boxes, count(*) AS f FROM per GROUP BY split, n_boxes),
med AS (SELECT split, CAST(trunc(quantile_cont(n_boxes, 0.5)) AS BIGINT) AS median FROM per GROUP BY split)
SELECT f.split, f.n_boxes,
       sum(f) OVER (PARTITION BY f.split ORDER BY f.n_boxes) / sum(f) OVER (PARTITION BY f.split) AS cum_fraction,
       m.median
FROM freq f JOIN med m USING (split)
"""

VAL_CAR_BOXES = _BOXES + """
SELECT split, frame_pos, label_pos, bbox_w, bbox_h, area FROM boxes WHERE split = 'val' AND category_name = 'car'
"""

EXTREME_BOXES_PER_CLASS = _BOXES + """
, flags AS (
    SELECT category_name, 'largest' AS flag_type, -area AS k, split, frame_pos, label_pos, area, aspect_ratio,
           'LARGEST ' || category_name AS reason FROM boxes
    UNION ALL SELECT category_name, 'smallest', area, split, frame_pos, label_pos, area, aspect_ratio,
           'SMALLEST ' || category_name FROM boxes
    UNION ALL SELECT category_name, 'tallest', aspect_ratio, split, frame_pos, label_pos, area, aspect_ratio,
           'TALLEST (skinny) ' || category_name FROM boxes
    UNION ALL SELECT category_name, 'widest', -aspect_ratio, split, frame_pos, label_pos, area, aspect_ratio,
           'WIDEST (flat) ' || category_name FROM boxes
)
SELECT category_name, flag_type, CAST(rank AS INTEGER) AS rank, split, frame_pos, label_pos, area, aspect_ratio,
       reason
FROM (SELECT *, row_number() OVER (PARTITION BY category_name, flag_type ORDER BY k, split, frame_pos, label_pos)
             AS rank FROM flags)
WHERE rank <= 3
"""

CROWDED_IMAGE_BOXES = _BOXES + """
, per AS (SELECT category_name, image_id, count(*) AS n FROM boxes GROUP BY category_name, image_id),
best AS (SELECT category_name, arg_min(image_id, (-n, image_id)) AS image_id, max(n) AS n
         FROM per GROUP BY category_name)
SELECT b.category_name, b.image_id, b.split, b.frame_pos, b.label_pos, best.n,
       'CROWDED (' || best.n || ' ' || b.category_name || ' instances in one image)' AS reason
FROM boxes b JOIN best USING (category_name, image_id)
"""

LOG_AREA_QUARTILES = _BOXES + """
, v AS (SELECT category_name, split, log10(greatest(area, 1.0)) AS v FROM boxes),
q AS (SELECT category_name, split, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY category_name, split),
r AS (SELECT category_name, CAST(row_number() OVER (ORDER BY quantile_cont(v, 0.5), category_name) AS INTEGER)
             AS class_rank FROM v GROUP BY category_name)
SELECT q.*, r.class_rank FROM q JOIN r USING (category_name)
"""

IQR_FENCE_OUTLIERS = _BOXES + """
, v AS (SELECT category_name, 'area' AS feature, split, frame_pos, label_pos, area AS value FROM boxes
        UNION ALL
        SELECT category_name, 'aspect_ratio', split, frame_pos, label_pos, aspect_ratio FROM boxes),
f AS (SELECT category_name, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY category_name, feature)
SELECT v.category_name, v.feature, split, frame_pos, label_pos, value,
       q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM v JOIN f USING (category_name, feature)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

POSITION_FENCE_OUTLIERS = _BOXES + """
, s AS (SELECT category_name, quantile_cont(center_x, 0.05) AS x5, quantile_cont(center_x, 0.95) AS x95,
               quantile_cont(center_y, 0.05) AS y5, quantile_cont(center_y, 0.95) AS y95,
               avg(center_x) AS mx, avg(center_y) AS my FROM boxes GROUP BY category_name),
o AS (SELECT b.category_name, split, frame_pos, label_pos, center_x, center_y,
             sqrt(pow(center_x - mx, 2) + pow(center_y - my, 2)) AS distance
      FROM boxes b JOIN s USING (category_name)
      WHERE center_x < x5 - 1.5 * (x95 - x5) OR center_x > x95 + 1.5 * (x95 - x5)
         OR center_y < y5 - 1.5 * (y95 - y5) OR center_y > y95 + 1.5 * (y95 - y5)),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY distance DESC, split, frame_pos, label_pos)
              AS rank FROM o)
SELECT category_name, CAST(rank AS INTEGER) AS rank, split, frame_pos, label_pos, center_x, center_y, distance,
       'POSITION outlier ' || category_name || ' (cx=' || CAST(round_even(center_x, 0) AS BIGINT) || ', cy='
       || CAST(round_even(center_y, 0) AS BIGINT) || ')' AS reason
FROM r WHERE rank <= 3
"""

CLASS_PAIR_IMAGE_COUNTS = _BOXES + """
, sets AS (SELECT DISTINCT image_id, category_name FROM boxes),
names AS (SELECT DISTINCT category_name FROM boxes),
pairs AS (SELECT a.category_name AS class_a, b.category_name AS class_b, count(*) AS n
          FROM sets a JOIN sets b USING (image_id) GROUP BY 1, 2)
SELECT x.category_name AS class_a, y.category_name AS class_b, coalesce(p.n, 0) AS n
FROM names x CROSS JOIN names y
LEFT JOIN pairs p ON p.class_a = x.category_name AND p.class_b = y.category_name
"""

SCENE_VALUE_COUNTS = """
WITH r AS (
    SELECT split, coalesce(len(list_filter(labels, lambda x: x.box2d IS NOT NULL)), 0) AS n_boxes,
           coalesce(attributes['weather'], 'unknown') AS weather, coalesce(attributes['scene'], 'unknown') AS scene,
           coalesce(attributes['timeofday'], 'unknown') AS timeofday
    FROM frames
), l AS (
    SELECT split, 'weather' AS attribute, weather AS value, n_boxes FROM r
    UNION ALL SELECT split, 'scene', scene, n_boxes FROM r
    UNION ALL SELECT split, 'timeofday', timeofday, n_boxes FROM r
), t AS (SELECT split, count(*) AS total FROM frames GROUP BY split)
SELECT l.split, attribute, value, count(*) AS n_frames, CAST(sum(n_boxes) AS BIGINT) AS n_boxes,
       100.0 * count(*) / max(t.total) AS pct
FROM l JOIN t USING (split) GROUP BY l.split, attribute, value
"""
