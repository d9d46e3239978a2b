-- Per key the winning change (greatest changed_at, then change_id), kept when it is an upsert.
SELECT value, someIntData1, someIntData2, someStringData1, someStringData2, changed_at, change_id
FROM (SELECT DISTINCT * FROM lookup_changes)
QUALIFY row_number() OVER (PARTITION BY value ORDER BY changed_at DESC, change_id DESC) = 1
    AND op = 'upsert'
