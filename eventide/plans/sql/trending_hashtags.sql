-- The ten tags of each hour with the largest gain over the clock hour before.
WITH p AS (SELECT string_split(line, ',') AS f FROM tag_posts),
t AS (SELECT substr(f[1], 1, 10) AS hour, lower(f[2]) AS tag FROM p WHERE len(f) >= 2 AND f[2] <> ''),
c AS (
  SELECT hour, tag, try_strptime(hour, '%Y%m%d%H') AS at, count(*) AS n
  FROM t WHERE regexp_full_match(hour, '[0-9]{10}') GROUP BY ALL
), g AS (
  SELECT c.hour, c.tag, c.n, coalesce(b.n, 0) AS previous_n, c.n - coalesce(b.n, 0) AS gain
  FROM c LEFT JOIN c b ON b.tag = c.tag AND b.at = c.at - INTERVAL 1 HOUR
  WHERE c.at IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY gain DESC, n DESC, tag) AS rank FROM g WHERE gain > 0)
SELECT hour, rank, tag, n, previous_n, gain FROM r WHERE rank <= 10
