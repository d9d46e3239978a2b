-- The dimension as it stood at 2026-03-05T00:00:00Z.
SELECT value, someIntData1, someIntData2, someStringData1, someStringData2, changed_at, change_id
FROM (SELECT DISTINCT * FROM lookup_changes WHERE changed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY value ORDER BY changed_at DESC, change_id DESC) = 1
    AND op = 'upsert'
