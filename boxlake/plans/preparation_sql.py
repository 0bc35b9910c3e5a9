"""Reference SQL (DuckDB dialect) for the preparation jobs; see ``profiling_sql``."""

SPLIT_INVENTORY = """
WITH s AS (SELECT split FROM images UNION SELECT split FROM annotations),
ni AS (SELECT split, count(*) AS n FROM images GROUP BY split),
na AS (SELECT split, count(*) AS n FROM annotations GROUP BY split),
nai AS (SELECT i.split, count(DISTINCT i.id) AS n FROM images i
        WHERE EXISTS (SELECT 1 FROM annotations a WHERE a.split = i.split AND a.image_id = i.id) GROUP BY i.split)
SELECT s.split, coalesce(ni.n, 0) AS n_images, coalesce(na.n, 0) AS n_annotations,
       coalesce(nai.n, 0) AS n_annotated_images, (SELECT count(*) FROM categories) AS n_categories
FROM s LEFT JOIN ni USING (split) LEFT JOIN na USING (split) LEFT JOIN nai USING (split)
"""

ANNOTATION_SIZE_LABELS = """
SELECT split, gt_pos, coalesce(area, bbox[3] * bbox[4]) AS area_used,
       CASE WHEN coalesce(area, bbox[3] * bbox[4]) IS NULL THEN NULL
            WHEN coalesce(area, bbox[3] * bbox[4]) < 1024 THEN 'small'
            WHEN coalesce(area, bbox[3] * bbox[4]) < 9216 THEN 'medium' ELSE 'large' END AS size
FROM annotations
"""

VALID_IMAGE_SCENES = """
WITH latest AS (
    SELECT name, arg_max(attributes, (CASE split WHEN 'train' THEN 1 WHEN 'val' THEN 2 ELSE 3 END, frame_pos))
           AS attributes
    FROM frames GROUP BY name
)
SELECT i.id, i.file_name,
       CASE WHEN l.name IS NULL THEN 'unknown' ELSE coalesce(l.attributes['weather'], 'unknown') END AS weather,
       CASE WHEN l.name IS NULL THEN 'unknown' ELSE coalesce(l.attributes['scene'], 'unknown') END AS scene,
       CASE WHEN l.name IS NULL THEN 'unknown' ELSE coalesce(l.attributes['timeofday'], 'unknown') END AS timeofday
FROM images i LEFT JOIN latest l ON l.name = i.file_name
WHERE i.split = 'valid'
"""

IMAGE_FILE_PATHS = """
WITH c AS (
    SELECT path, 'coco' AS store, regexp_extract(path, '/coco/([^/]+)/([^/]+)$', 1) AS folder,
           regexp_extract(path, '/coco/([^/]+)/([^/]+)$', 2) AS fname FROM image_files
    UNION ALL
    SELECT path, 'frames', regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 1),
           regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 2) FROM image_files
), cand AS (
    SELECT i.split, i.id, c.path,
           CASE WHEN c.store = 'coco' AND c.folder = i.split THEN 1 WHEN c.store = 'coco' THEN 2 ELSE 3 END AS p,
           CASE WHEN c.store = 'coco' THEN coalesce(list_position(['train', 'valid', 'test'], c.folder), 99)
                ELSE coalesce(list_position(['train', 'val'], c.folder), 99) END AS s
    FROM images i JOIN c ON c.fname = i.file_name AND c.fname <> ''
), best AS (
    SELECT split, id, arg_min(path, (p, s, path)) AS path, CAST(min(p) AS INTEGER) AS priority
    FROM cand GROUP BY split, id
)
SELECT i.split, i.id, b.path, b.priority FROM images i LEFT JOIN best b USING (split, id)
"""

SPLITS_NORMALISED = """
WITH r AS (SELECT CASE WHEN split = 'val' THEN 'valid' ELSE split END AS split, id, file_name FROM images)
SELECT * FROM r
UNION ALL
SELECT 'test', id, file_name FROM r WHERE split = 'valid' AND NOT EXISTS (SELECT 1 FROM r WHERE split = 'test')
"""

CLASS_IMAGE_SHARES = """
WITH a AS (SELECT DISTINCT a.split, a.category_id, a.image_id FROM annotations a
           JOIN (SELECT DISTINCT split, id FROM images) i ON i.split = a.split AND i.id = a.image_id),
t AS (SELECT split, count(*) AS total FROM images GROUP BY split)
SELECT a.split, a.category_id, c.name, count(*) AS n_images, 100.0 * count(*) / max(t.total) AS pct
FROM a JOIN t USING (split) LEFT JOIN categories c ON c.id = a.category_id
GROUP BY a.split, a.category_id, c.name
"""

DATASET_CHECKS = """
WITH s AS (SELECT split FROM images UNION SELECT split FROM annotations),
ids AS (SELECT DISTINCT split, id FROM images),
f AS (
    SELECT a.split, a.gt_pos, unnest(list_filter([
        CASE WHEN i.id IS NULL THEN 'orphan' END,
        CASE WHEN a.id IS NULL THEN 'missing_id' END,
        CASE WHEN a.image_id IS NULL THEN 'missing_image_id' END,
        CASE WHEN a.category_id IS NULL THEN 'missing_category_id' END,
        CASE WHEN a.bbox IS NULL THEN 'missing_bbox' END,
        CASE WHEN a.area IS NULL THEN 'missing_area' END], lambda x: x IS NOT NULL)) AS "check"
    FROM annotations a LEFT JOIN ids i ON i.split = a.split AND i.id = a.image_id
), rec AS (
    SELECT split, "check", count(*) AS n, list(gt_pos ORDER BY gt_pos)[1:5] AS first_five FROM f GROUP BY ALL
), grid AS (
    SELECT s.split, c."check" FROM s CROSS JOIN (SELECT unnest(['orphan', 'missing_id', 'missing_image_id',
        'missing_category_id', 'missing_bbox', 'missing_area']) AS "check") c
), checks AS (
    SELECT g.split, g."check", coalesce(r.n, 0) AS n, coalesce(r.first_five, []::BIGINT[]) AS first_five
    FROM grid g LEFT JOIN rec r USING (split, "check")
    UNION ALL
    SELECT split, 'no_images', CASE WHEN split IN (SELECT split FROM images) THEN 0 ELSE 1 END, []::BIGINT[]
    FROM s
    UNION ALL
    SELECT split, 'no_annotations', CASE WHEN split IN (SELECT split FROM annotations) THEN 0 ELSE 1 END,
           []::BIGINT[] FROM s
)
SELECT *, max(n) OVER (PARTITION BY split) = 0 AS valid FROM checks
"""

IMAGE_FILE_LISTING = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length
FROM image_files
WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND contains(regexp_extract(path, '[^/]*$'), '.')
  AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) IN ('jpg', 'jpeg', 'png', 'bmp', 'webp')
"""

_CONVERTED = """
WITH files AS (
    SELECT DISTINCT regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 1) AS split,
           regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 2) AS name
    FROM image_files WHERE regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 2) <> ''
), fr AS (
    SELECT f.*, EXISTS (SELECT 1 FROM files x WHERE x.split = f.split AND x.name = f.name) AS has_file FROM frames f
), lab AS (
    SELECT split, frame_pos, has_file, unnest(labels) AS l, generate_subscripts(labels, 1) - 1 AS label_pos
    FROM fr WHERE labels IS NOT NULL
), cats AS (SELECT id, name FROM categories WHERE id BETWEEN 1 AND 10),
conv AS (
    SELECT split, frame_pos, has_file, label_pos, c.id AS category_id,
           greatest(l.box2d.x1, 0.0) AS x1, greatest(l.box2d.y1, 0.0) AS y1,
           least(l.box2d.x2, 1280.0) - greatest(l.box2d.x1, 0.0) AS w,
           least(l.box2d.y2, 720.0) - greatest(l.box2d.y1, 0.0) AS h
    FROM lab LEFT JOIN cats c ON c.name = l.category
    WHERE l.box2d IS NOT NULL
)
"""

CONVERTED_ANNOTATIONS = _CONVERTED + """
SELECT split, row_number() OVER (PARTITION BY split ORDER BY frame_pos, label_pos) AS id, frame_pos AS image_id,
       CAST(category_id AS INTEGER) AS category_id, [x1, y1, w, h] AS bbox, w * h AS area, 0 AS iscrowd
FROM conv WHERE has_file AND category_id IS NOT NULL AND w > 0 AND h > 0
"""

CONVERSION_COUNTS = _CONVERTED + """
, im AS (SELECT split, count(*) FILTER (WHERE has_file) AS images_kept,
                count(*) FILTER (WHERE NOT has_file) AS images_missing FROM fr GROUP BY split),
bx AS (SELECT split,
              count(*) FILTER (WHERE category_id IS NOT NULL AND w > 0 AND h > 0) AS boxes_kept,
              count(*) FILTER (WHERE category_id IS NULL) AS skipped_class,
              count(*) FILTER (WHERE category_id IS NOT NULL AND NOT (w > 0 AND h > 0)) AS skipped_size
       FROM conv WHERE has_file GROUP BY split)
SELECT im.split, images_kept, images_missing, coalesce(boxes_kept, 0) AS boxes_kept,
       coalesce(skipped_class, 0) AS skipped_class, coalesce(skipped_size, 0) AS skipped_size
FROM im LEFT JOIN bx USING (split)
"""

LATEST_FRAME_VERSIONS = """
SELECT split, name, max(frame_pos) AS frame_pos,
       arg_max(attributes['weather'], frame_pos) AS weather, arg_max(attributes['scene'], frame_pos) AS scene,
       arg_max(attributes['timeofday'], frame_pos) AS timeofday,
       CAST(arg_max(coalesce(len(list_filter(labels, lambda x: x.box2d IS NOT NULL)), 0), frame_pos) AS INTEGER)
           AS n_boxes,
       count(*) AS versions
FROM frames GROUP BY split, name
"""

COPY_STATUS_COUNTS = """
WITH found AS (SELECT DISTINCT regexp_extract(path, '/coco/valid/([^/]+)$', 1) AS file_name FROM image_files
               WHERE regexp_extract(path, '/coco/valid/([^/]+)$', 1) <> ''),
m AS (SELECT CASE WHEN f.file_name IS NULL THEN 'missing' ELSE 'copied' END AS status
      FROM images i LEFT JOIN found f USING (file_name) WHERE i.split = 'valid')
SELECT s.status, count(m.status) AS n FROM (SELECT unnest(['copied', 'missing']) AS status) s
LEFT JOIN m USING (status) GROUP BY s.status
"""

ANNOTATION_REPAIRS = """
WITH a AS (
    SELECT an.*, im.width, row_number() OVER (PARTITION BY an.split, an.id, image_id, category_id, bbox, area, iscrowd,
                                              segmentation ORDER BY gt_pos) AS turn,
           greatest(bbox[1], 0) AS x, greatest(bbox[2], 0) AS y,
           least(bbox[1] + bbox[3], im.width) - greatest(bbox[1], 0) AS w,
           least(bbox[2] + bbox[4], im.height) - greatest(bbox[2], 0) AS h
    FROM annotations an LEFT JOIN images im ON im.split = an.split AND im.id = an.image_id),
r AS (SELECT *, CASE WHEN width IS NULL THEN 'orphan' WHEN bbox IS NULL THEN 'no_box'
                     WHEN category_id NOT BETWEEN 1 AND 10 THEN 'unknown_class'
                     WHEN NOT (w > 0 AND h > 0) THEN 'empty_box' WHEN turn > 1 THEN 'repeat' END AS reason FROM a)
SELECT split, gt_pos, reason, CASE WHEN reason IS NULL THEN [x, y, w, h] END AS bbox,
       CASE WHEN reason IS NULL THEN w * h END AS area
FROM r
"""

RELATIVE_LABELS = """
WITH stored AS (SELECT DISTINCT regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 1) AS split,
                       regexp_extract(path, '/frames/images/([^/]+)/([^/]+)$', 2) AS name FROM image_files),
f AS (SELECT DISTINCT ON (split, name) split, name, labels FROM frames SEMI JOIN stored USING (split, name)
      ORDER BY split, name, frame_pos DESC),
l AS (SELECT split, name, unnest(labels) AS l, generate_subscripts(labels, 1) - 1 AS label_pos FROM f),
c AS (SELECT split, name, label_pos, CASE WHEN l.category <> 'traffic light' THEN l.category
             WHEN l.attributes.trafficLightColor IN ('green', 'red', 'yellow') THEN 'tl_' || l.attributes.trafficLightColor
             ELSE 'tl_none' END AS class_name,
             greatest(0, least(1280, l.box2d.x1)) AS x1, greatest(0, least(1280, l.box2d.x2)) AS x2,
             greatest(0, least(720, l.box2d.y1)) AS y1, greatest(0, least(720, l.box2d.y2)) AS y2
      FROM l WHERE l.box2d IS NOT NULL AND l.category IS NOT NULL),
m AS (SELECT model_class_name AS class_name, min(model_class_id) AS class_id FROM class_map GROUP BY ALL)
SELECT split, name, CAST(label_pos AS INTEGER) AS label_pos, class_id, (x1 + x2) / 2 / 1280 AS cx, (y1 + y2) / 2 / 720 AS cy,
       (x2 - x1) / 1280 AS w, (y2 - y1) / 720 AS h
FROM c JOIN m USING (class_name) WHERE x2 > x1 AND y2 > y1
"""

LEAKED_IMAGE_COUNTS = """
WITH sets AS (SELECT DISTINCT 'frames/' || split AS s, name FROM frames
              UNION SELECT 'coco/' || split, file_name FROM images),
files AS (SELECT s, name, content FROM image_files JOIN sets
          ON path LIKE '%/' || CASE WHEN s LIKE 'frames/%' THEN 'frames/images/' || s[8:] ELSE s END || '/' || name
          WHERE octet_length(content) > 0 AND regexp_extract(path, '[^/]+$') = name),
pairs AS (SELECT t.train_set, e.eval_set FROM (SELECT unnest(['frames/train', 'coco/train']) AS train_set) t,
          (SELECT unnest(['frames/val', 'coco/valid', 'coco/test']) AS eval_set) e),
named AS (SELECT DISTINCT train_set, eval_set, e.name FROM pairs JOIN sets e ON e.s = eval_set
          JOIN sets t ON t.s = train_set AND t.name = e.name),
alike AS (SELECT DISTINCT train_set, eval_set, e.name FROM pairs JOIN files e ON e.s = eval_set
          JOIN files t ON t.s = train_set AND t.content = e.content),
n AS (SELECT train_set, eval_set, (SELECT count(*) FROM sets WHERE s = eval_set) AS n_images,
             (SELECT count(*) FROM named x WHERE (x.train_set, x.eval_set) = (p.train_set, p.eval_set)) AS same_name,
             (SELECT count(*) FROM alike x WHERE (x.train_set, x.eval_set) = (p.train_set, p.eval_set)) AS same_content,
             (SELECT count(*) FROM (FROM named UNION FROM alike) x
              WHERE (x.train_set, x.eval_set) = (p.train_set, p.eval_set)) AS leaked FROM pairs p)
SELECT *, CASE WHEN n_images > 0 THEN leaked / n_images ELSE 0.0 END AS share FROM n
"""
