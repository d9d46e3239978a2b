-- Position, partition end, lag and stored backlog of each group in each committed partition.
WITH lc AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM (SELECT DISTINCT * FROM offset_commits)
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), ids AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM ids GROUP BY topic, "partition")
SELECT lc.group_id, lc.topic, lc."partition", lc.committed_offset,
       coalesce(ends.e, 0) AS end_offset,
       greatest(coalesce(ends.e, 0) - lc.committed_offset, 0) AS lag,
       (SELECT count(*) FROM ids WHERE ids.topic = lc.topic AND ids."partition" = lc."partition"
          AND ids."offset" >= lc.committed_offset) AS backlog_records
FROM lc LEFT JOIN ends ON ends.topic = lc.topic AND ends."partition" = lc."partition"
