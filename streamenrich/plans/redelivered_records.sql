-- Record ids stored more than once.
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
