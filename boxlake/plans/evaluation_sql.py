"""Reference SQL (DuckDB dialect) for the evaluation and scoring jobs; see ``profiling_sql``."""

VALID_PREDICTIONS_NUMBERED = """
WITH v AS (SELECT DISTINCT id FROM images WHERE split = 'valid'),
kept AS (SELECT p.* FROM predictions p WHERE p.image_id IN (SELECT id FROM v)),
rej AS (SELECT model, count(*) AS n FROM predictions WHERE image_id NOT IN (SELECT id FROM v) GROUP BY model)
SELECT k.model, row_number() OVER (PARTITION BY k.model ORDER BY pred_pos) AS id, image_id, category_id, bbox,
       score, bbox[3] * bbox[4] AS area, coalesce(r.n, 0) AS n_rejected
FROM kept k LEFT JOIN rej r USING (model)
"""

_VALID_BOXES = """
WITH v AS (SELECT DISTINCT id FROM images WHERE split = 'valid'),
g AS (SELECT image_id, gt_pos, bbox[1] AS gx, bbox[2] AS gy, bbox[3] AS gw, bbox[4] AS gh FROM annotations
      WHERE split = 'valid' AND bbox IS NOT NULL AND image_id IN (SELECT id FROM v)),
p AS (SELECT model, image_id, pred_pos, bbox[1] AS px, bbox[2] AS py, bbox[3] AS pw, bbox[4] AS ph
      FROM predictions WHERE bbox IS NOT NULL AND image_id IN (SELECT id FROM v))
"""

OVERLAPPING_PAIRS = _VALID_BOXES + """
, pairs AS (
    SELECT p.model, p.image_id, g.gt_pos, p.pred_pos,
           greatest(0.0, least(px + pw, gx + gw) - greatest(px, gx))
           * greatest(0.0, least(py + ph, gy + gh) - greatest(py, gy)) AS inter,
           pw * ph + gw * gh AS sum_area
    FROM p JOIN g USING (image_id)
)
SELECT model, image_id, gt_pos, pred_pos,
       CASE WHEN sum_area - inter > 0 THEN inter / (sum_area - inter) ELSE 0.0 END AS iou
FROM pairs WHERE (CASE WHEN sum_area - inter > 0 THEN inter / (sum_area - inter) ELSE 0.0 END) > 0
"""

GT_AND_PREDICTION_COUNTS = """
WITH v AS (SELECT DISTINCT id FROM images WHERE split = 'valid'),
g AS (SELECT category_id, count(*) AS n_gt FROM annotations
      WHERE split = 'valid' AND image_id IN (SELECT id FROM v) GROUP BY category_id),
p AS (SELECT model, category_id, count(*) AS n_pred FROM predictions WHERE image_id IN (SELECT id FROM v)
      GROUP BY model, category_id),
m AS (SELECT DISTINCT model FROM predictions)
SELECT m.model, CAST(g.category_id AS INTEGER) AS category_id, c.name, g.n_gt, coalesce(p.n_pred, 0) AS n_pred,
       CAST(row_number() OVER (PARTITION BY m.model ORDER BY g.n_gt DESC, g.category_id) AS INTEGER) AS ordinal
FROM g CROSS JOIN m LEFT JOIN p ON p.model = m.model AND p.category_id = g.category_id
LEFT JOIN categories c ON c.id = g.category_id
"""

SIZE_COUNTS_PER_CLASS = """
WITH v AS (SELECT DISTINCT id FROM images WHERE split = 'valid'),
s AS (SELECT category_id, coalesce(area, bbox[3] * bbox[4]) AS a FROM annotations
      WHERE split = 'valid' AND image_id IN (SELECT id FROM v) AND coalesce(area, bbox[3] * bbox[4]) IS NOT NULL),
c AS (SELECT category_id, count(*) FILTER (WHERE a < 1024) AS n_small,
             count(*) FILTER (WHERE a >= 1024 AND a < 9216) AS n_medium, count(*) FILTER (WHERE a >= 9216) AS n_large
      FROM s GROUP BY category_id)
SELECT CAST(c.category_id AS INTEGER) AS category_id, k.name, n_small, n_medium, n_large,
       100.0 * n_small / (n_small + n_medium + n_large) AS pct_small
FROM c LEFT JOIN categories k ON k.id = c.category_id
"""

_NORMALISED = """
WITH d AS (SELECT DISTINCT * FROM detections),
ids AS (SELECT file_name, min(id) AS image_id FROM images WHERE split = 'test' GROUP BY file_name),
r AS (SELECT d.*, ids.image_id FROM d JOIN ids USING (file_name) WHERE confidence >= 0.25),
capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, image_id
                 ORDER BY confidence DESC, x1, y1, x2, y2, class_id) AS rn FROM r) WHERE rn <= 300),
mapped AS (
    SELECT c.*, CASE WHEN c.model = 'one_stage_n640' THEN m.category_id
                     WHEN c.class_id BETWEEN 0 AND 9 THEN c.class_id + 1 END AS category_id
    FROM capped c LEFT JOIN class_map m ON m.model_class_id = c.class_id
)
"""

NORMALISED_DETECTIONS = _NORMALISED + """
SELECT model, image_id, CAST(category_id AS INTEGER) AS category_id,
       [round_even(x1, 2), round_even(y1, 2), round_even(x2 - x1, 2), round_even(y2 - y1, 2)] AS bbox,
       round_even(confidence, 4) AS score
FROM mapped WHERE category_id IS NOT NULL
"""

SCORING_RUN_SUMMARY = _NORMALISED + """
, n AS (SELECT model, count(*) AS n_detections FROM mapped WHERE category_id IS NOT NULL GROUP BY model),
f AS (SELECT count(*) AS n_files FROM image_files
      WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AND contains(regexp_extract(path, '[^/]*$'), '.')
        AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) IN ('jpg', 'jpeg', 'png', 'bmp', 'webp')
        AND contains(path, '/coco/test/'))
SELECT model, n_detections, n_files, n_detections / greatest(n_files, 1) AS per_file FROM n CROSS JOIN f
"""

REVIEW_SAMPLE_CAPTIONS = """
WITH stored AS (SELECT DISTINCT regexp_extract(path, '/coco/valid/([^/]+)$', 1) AS file_name FROM image_files),
cand AS (SELECT DISTINCT id FROM images WHERE split = 'valid' AND file_name IN (SELECT file_name FROM stored)),
cnt AS (SELECT image_id, count(*) AS n, min(pred_pos) AS first FROM predictions WHERE model = 'transformer_m640'
        GROUP BY image_id),
top AS (SELECT c.id AS image_id,
               CAST(row_number() OVER (ORDER BY coalesce(n, 0) DESC, first ASC NULLS LAST, c.id) AS INTEGER) AS rank
        FROM cand c LEFT JOIN cnt ON cnt.image_id = c.id
        QUALIFY rank <= 10)
SELECT t.rank, a.image_id, 'gt' AS kind, a.gt_pos AS pos, a.bbox, 'GT:' || coalesce(c.name, '?') AS caption
FROM annotations a JOIN top t USING (image_id) LEFT JOIN categories c ON c.id = a.category_id
WHERE a.split = 'valid'
UNION ALL
SELECT t.rank, p.image_id, 'pred', p.pred_pos, p.bbox, 'P:' || coalesce(c.name, '?') || ' ' || printf('%.2f', p.score)
FROM predictions p JOIN top t USING (image_id) LEFT JOIN categories c ON c.id = p.category_id
WHERE p.model = 'transformer_m640' AND p.score >= 0.3
"""

REVIEW_DOCUMENTS = """
WITH latest AS (
    SELECT name, arg_max(attributes, (CASE split WHEN 'train' THEN 1 WHEN 'val' THEN 2 ELSE 3 END, frame_pos))
           AS attributes
    FROM frames GROUP BY name
), img AS (SELECT id, file_name, width, height FROM images WHERE split = 'valid'),
g AS (
    SELECT a.image_id, list({'label': coalesce(c.name, 'unknown'),
                             'bounding_box': [a.bbox[1] / i.width, a.bbox[2] / i.height, a.bbox[3] / i.width,
                                              a.bbox[4] / i.height],
                             'bbox_area': round_even((a.bbox[3] / i.width) * (a.bbox[4] / i.height), 6)}
                            ORDER BY a.gt_pos) AS ground_truth
    FROM annotations a JOIN img i ON i.id = a.image_id LEFT JOIN categories c ON c.id = a.category_id
    WHERE a.split = 'valid' AND a.bbox IS NOT NULL GROUP BY a.image_id
), p AS (
    SELECT p.image_id, list({'label': coalesce(c.name, 'unknown'),
                             'bounding_box': [p.bbox[1] / i.width, p.bbox[2] / i.height, p.bbox[3] / i.width,
                                              p.bbox[4] / i.height],
                             'confidence': p.score,
                             'bbox_area': round_even((p.bbox[3] / i.width) * (p.bbox[4] / i.height), 6)}
                            ORDER BY p.pred_pos) AS predictions
    FROM predictions p JOIN img i ON i.id = p.image_id LEFT JOIN categories c ON c.id = p.category_id
    WHERE p.model = 'transformer_m640' AND p.bbox IS NOT NULL GROUP BY p.image_id
)
SELECT i.id, i.file_name,
       CASE WHEN l.name IS NULL THEN NULL ELSE coalesce(l.attributes['weather'], 'unknown') END AS weather,
       CASE WHEN l.name IS NULL THEN NULL ELSE coalesce(l.attributes['scene'], 'unknown') END AS scene,
       CASE WHEN l.name IS NULL THEN NULL ELSE coalesce(l.attributes['timeofday'], 'unknown') END AS timeofday,
       coalesce(g.ground_truth, []) AS ground_truth, coalesce(p.predictions, []) AS predictions
FROM img i LEFT JOIN latest l ON l.name = i.file_name LEFT JOIN g ON g.image_id = i.id
LEFT JOIN p ON p.image_id = i.id
"""
