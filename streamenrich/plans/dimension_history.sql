-- Validity intervals of each upsert, ended by the key's next change.
WITH c AS (SELECT DISTINCT * FROM lookup_changes),
w AS (SELECT *, lead(changed_at) OVER (PARTITION BY value ORDER BY changed_at, change_id) AS nx FROM c)
SELECT value, change_id, changed_at AS valid_from, nx AS valid_to,
       someIntData1, someIntData2, someStringData1, someStringData2
FROM w WHERE op = 'upsert'
