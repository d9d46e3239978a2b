-- Maximal runs of missing offsets between the smallest and greatest present offset.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
