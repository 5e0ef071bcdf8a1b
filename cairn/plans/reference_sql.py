"""Plain SQL statements of what several queries return, over the input tables as views.

They state each result declaratively, independent of how the Spark jobs
compute it, and the test suite compares both on the sample tables.
"""

# Points: lines with exactly two finite decimal numbers after dropping a trailing CR and outer blanks/tabs.
POINTS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS s
  FROM point_lines),
tok AS (SELECT file_name, line_no, regexp_split_to_array(s, '[ \t]+') AS a FROM t)
SELECT DISTINCT file_name, line_no, CAST(a[1] AS DOUBLE) AS x, CAST(a[2] AS DOUBLE) AS y
FROM tok
WHERE len(a) = 2
  AND regexp_full_match(a[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(a[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

SCAN_POINTS_SQL = POINTS_SQL

NORMALIZE_RANGE_SQL = f"""
WITH p AS ({POINTS_SQL}),
s AS (SELECT file_name, min(x) lx, max(x) hx, min(y) ly, max(y) hy FROM p GROUP BY file_name)
SELECT p.file_name, p.line_no,
       CASE WHEN hx > lx THEN (x - lx) / (hx - lx) ELSE 0.0 END AS x,
       CASE WHEN hy > ly THEN (y - ly) / (hy - ly) ELSE 0.0 END AS y
FROM p JOIN s USING (file_name)
"""

NORMALIZE_ZSCORE_SQL = f"""
WITH p AS ({POINTS_SQL}),
s AS (SELECT file_name, avg(x) mx, stddev_pop(x) sx, avg(y) my, stddev_pop(y) sy FROM p GROUP BY file_name)
SELECT p.file_name, p.line_no,
       CASE WHEN sx > 0 THEN (x - mx) / sx ELSE 0.0 END AS x,
       CASE WHEN sy > 0 THEN (y - my) / sy ELSE 0.0 END AS y
FROM p JOIN s USING (file_name)
"""

# Nearest of each file's first six points (lowest index on ties) and its distance.
NEAREST_CENTROID_SQL = f"""
WITH p AS ({POINTS_SQL}),
c AS (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS idx, x AS cx, y AS cy
      FROM p QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 6),
d AS (SELECT p.file_name, p.line_no, c.idx, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
      FROM p JOIN c USING (file_name))
SELECT file_name, line_no, CAST(min(idx) AS INTEGER) AS cluster, min(dist) AS dist
FROM (SELECT *, min(dist) OVER (PARTITION BY file_name, line_no) AS m FROM d) WHERE dist = m
GROUP BY file_name, line_no
"""

LLOYD_STEP_SQL = f"""
WITH p AS ({POINTS_SQL}),
c AS (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS idx, x AS cx, y AS cy
      FROM p QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 6),
d AS (SELECT p.file_name, p.line_no, p.x, p.y, c.idx,
             sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
      FROM p JOIN c USING (file_name)),
a AS (SELECT file_name, line_no, x, y, min(idx) AS idx FROM
        (SELECT *, min(dist) OVER (PARTITION BY file_name, line_no) AS m FROM d) WHERE dist = m
      GROUP BY file_name, line_no, x, y),
g AS (SELECT file_name, idx, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM a GROUP BY file_name, idx)
SELECT c.file_name, CAST(c.idx AS INTEGER) AS cluster, coalesce(g.n, 0) AS size,
       coalesce(g.mx, c.cx) AS cx, coalesce(g.my, c.cy) AS cy
FROM c LEFT JOIN g ON c.file_name = g.file_name AND c.idx = g.idx
"""

RADIUS_NEIGHBORS_SQL = f"""
WITH p AS ({POINTS_SQL})
SELECT a.file_name, a.line_no AS src_line, b.line_no AS dst_line,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM p a JOIN p b ON a.file_name = b.file_name
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 15
"""

COHORT_FILTER_SQL = """
SELECT line_no, taxonomy_id, topt_ave,
       CASE WHEN topt_ave <= 10 THEN 'low' ELSE 'medium' END AS cohort
FROM organisms WHERE topt_ave <= 10 OR (topt_ave >= 20 AND topt_ave <= 40)
"""

COHORT_LIMIT_SQL = """
SELECT line_no, taxonomy_id, topt_ave FROM organisms
WHERE topt_ave >= 20 AND topt_ave <= 40 ORDER BY line_no LIMIT 50
"""

BINARY_LABEL_SQL = r"""
SELECT record_id, source,
       CASE WHEN regexp_replace(trim(income), '\.$', '') = '>50K' THEN 1 ELSE 0 END AS label
FROM census
"""

ONE_HOT_SQL = """
WITH l AS (
  SELECT record_id, column_name, column_index, value FROM (
    SELECT record_id, 'workclass' AS column_name, 0 AS column_index, workclass AS value FROM census UNION ALL
    SELECT record_id, 'education', 1, education FROM census UNION ALL
    SELECT record_id, 'marital_status', 2, marital_status FROM census UNION ALL
    SELECT record_id, 'occupation', 3, occupation FROM census UNION ALL
    SELECT record_id, 'relationship', 4, relationship FROM census UNION ALL
    SELECT record_id, 'race', 5, race FROM census UNION ALL
    SELECT record_id, 'sex', 6, sex FROM census UNION ALL
    SELECT record_id, 'native_country', 7, native_country FROM census) WHERE value IS NOT NULL),
v AS (SELECT column_name, value,
             CAST(row_number() OVER (ORDER BY column_index, value COLLATE "C") - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT column_name, column_index, value FROM l))
SELECT l.record_id, l.column_name || '_' || l.value AS feature, v.position
FROM l JOIN v USING (column_name, value)
"""

LEARNING_CURVE_SQL = """
WITH r AS (
  SELECT run_id, epoch, split, arg_max((accuracy, loss, rmse), (logged_at, coalesce(accuracy, -1e300), coalesce(loss, -1e300), coalesce(rmse, -1e300))) AS m
  FROM training_log GROUP BY run_id, epoch, split)
SELECT run_id, epoch, split, m[1] AS accuracy, m[2] AS loss, m[3] AS rmse FROM r WHERE epoch IS NOT NULL
"""

STAR_ENRICH_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.source, u.age, u.gender, u.occupation, f.genre_flags
FROM ratings r LEFT JOIN raters u USING (user_id) LEFT JOIN films f USING (movie_id)
"""
