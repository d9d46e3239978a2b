-- Commits whose offset is below the group's previous commit in the partition.
WITH c AS (SELECT DISTINCT * FROM offset_commits),
o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset, metadata
FROM o WHERE committed_offset < previous_offset
