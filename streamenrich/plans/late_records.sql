-- Records more than 60 s older than the newest record before them (by offset) in their partition.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM r)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(mx) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM m WHERE epoch_us(mx) - epoch_us("timestamp") > 60000000
