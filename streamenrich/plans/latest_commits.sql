-- Each group's latest commit per partition: greatest committed_at, ties to the greater offset.
SELECT group_id, topic, "partition", committed_offset, committed_at, metadata
FROM (SELECT DISTINCT * FROM offset_commits)
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY committed_at DESC, committed_offset DESC) = 1
