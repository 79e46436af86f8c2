-- Complete and blank blocks of every well-formed flat log (zero when none).
WITH m AS (
    SELECT path, string_split(path, '/')[2] AS folder,
           CASE WHEN contains(path, 'BALogFile') THEN 'malfunction'
                WHEN contains(path, 'DosKonfigLog') THEN 'configuration' END AS kind
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND size_bytes > 0
      AND (contains(path, 'BALogFile') OR contains(path, 'DosKonfigLog'))
), files AS (
    SELECT m.path, m.kind, h.value AS header,
           len(string_split(regexp_replace(split_part(h.value, ';;', 1), ';+$', ''), ';')) AS w
    FROM m JOIN log_lines h ON h.path = m.path AND h.line_no = 0
    WHERE length(m.folder) >= 8
), ok AS (
    SELECT * FROM files WHERE (kind = 'malfunction' AND w = 7) OR (kind = 'configuration' AND w = 10)
), blocks AS (
    SELECT path, c[i * w + 1 : i * w + w] AS b
    FROM (SELECT ok.path, ok.w, c, unnest(range(0, len(c) // ok.w)) AS i
          FROM (SELECT l.path, string_split(l.value, ';')[1:-2] AS c
                FROM log_lines l JOIN ok ON l.path = ok.path
                WHERE l.line_no > 0 AND l.value <> ok.header) x
          JOIN ok ON x.path = ok.path)
)
SELECT ok.path, ok.kind,
       count(b) AS blocks,
       count(b) FILTER (WHERE len(list_filter(b, lambda x: x <> '')) = 0) AS blank
FROM ok LEFT JOIN blocks ON ok.path = blocks.path
GROUP BY ok.path, ok.kind
