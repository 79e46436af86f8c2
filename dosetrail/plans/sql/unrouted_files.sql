-- Every landed file that yields no table rows, with the first reason that applies.
WITH f AS (
    SELECT path, size_bytes, string_split(path, '/') AS p,
           CASE WHEN contains(path, 'BALogFile') THEN 'malfunction'
                WHEN contains(path, 'DosKonfigLog') THEN 'configuration'
                WHEN contains(path, 'MasterPrgLog') THEN 'production' END AS kind
    FROM landing_files
), h AS (
    SELECT path, value AS header,
           len(string_split(regexp_replace(split_part(value, ';;', 1), ';+$', ''), ';')) AS width
    FROM log_lines WHERE line_no = 0
), body AS (
    SELECT DISTINCT path FROM log_lines WHERE line_no = 1
), r AS (
    SELECT f.path, f.size_bytes,
           CASE WHEN len(f.p) <> 3 THEN 'depth'
                WHEN f.kind IS NULL THEN 'no_kind'
                WHEN f.size_bytes = 0 THEN 'empty'
                WHEN length(f.p[2]) < 8
                  OR (f.kind = 'production' AND strpos(substr(f.p[3], 13), '.') = 0)
                  OR (f.kind = 'malfunction' AND h.width <> 7)
                  OR (f.kind = 'configuration' AND h.width <> 10) THEN 'malformed'
                WHEN body.path IS NULL THEN 'header_only' END AS reason
    FROM f LEFT JOIN h ON f.path = h.path LEFT JOIN body ON f.path = body.path
)
SELECT path, reason, size_bytes FROM r WHERE reason IS NOT NULL
