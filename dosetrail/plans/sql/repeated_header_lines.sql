-- Routed files with lines after line 0 equal to their header.
WITH m AS (
    SELECT path FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND size_bytes > 0
      AND (contains(path, 'BALogFile') OR contains(path, 'DosKonfigLog') OR contains(path, 'MasterPrgLog'))
), h AS (
    SELECT l.path, l.value AS header FROM log_lines l JOIN m ON l.path = m.path WHERE l.line_no = 0
)
SELECT l.path, count(*) AS repeats, min(l.line_no) AS first_line_no
FROM log_lines l JOIN h ON l.path = h.path
WHERE l.line_no > 0 AND l.value = h.header
GROUP BY l.path
