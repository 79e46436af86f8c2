-- Data lines of routed logs whose last cell lacks its terminator.
WITH m AS (
    SELECT path,
           CASE WHEN contains(path, 'BALogFile') THEN 'malfunction'
                WHEN contains(path, 'DosKonfigLog') THEN 'configuration'
                WHEN contains(path, 'MasterPrgLog') THEN 'production' END AS kind
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND size_bytes > 0
), h AS (
    SELECT l.path, m.kind, l.value AS header
    FROM log_lines l JOIN m ON l.path = m.path
    WHERE l.line_no = 0 AND m.kind IS NOT NULL
)
SELECT l.path, l.line_no, string_split(l.value, ';')[-1] AS lost, h.kind
FROM log_lines l JOIN h ON l.path = h.path
WHERE l.line_no > 0 AND l.value <> '' AND NOT ends_with(l.value, ';') AND l.value <> h.header
