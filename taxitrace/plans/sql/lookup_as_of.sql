-- Both lookups as they stood on 2026-03-01 00:00 UTC.
SELECT lookup_name, id, description FROM lookup_changes
WHERE changed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY lookup_name, id ORDER BY changed_at DESC) = 1
