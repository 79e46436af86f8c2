-- One row per non-blank 7-cell block of well-formed malfunction logs.
WITH m AS (
    SELECT path, string_split(path, '/')[2] AS folder
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND contains(path, 'BALogFile') AND size_bytes > 0
), files AS (
    SELECT m.path, substr(m.folder, 5, 4) AS line_number, h.value AS header
    FROM m JOIN log_lines h ON h.path = m.path AND h.line_no = 0
    WHERE length(m.folder) >= 8
      AND len(string_split(regexp_replace(split_part(h.value, ';;', 1), ';+$', ''), ';')) = 7
), cells AS (
    SELECT f.line_number, string_split(l.value, ';')[1:-2] AS c
    FROM log_lines l JOIN files f ON l.path = f.path
    WHERE l.line_no > 0 AND l.value <> f.header
), blocks AS (
    SELECT line_number, c[i * 7 + 1 : i * 7 + 7] AS b
    FROM (SELECT line_number, c, unnest(range(0, len(c) // 7)) AS i FROM cells)
)
SELECT line_number || b[1] AS PROD_DOSER_LINE_NUMBER, b[2] AS PROD_DOSER_MALF_MESG_NUM,
       b[3] AS PROD_DOSER_MALF_DT, b[4] AS PROD_DOSER_NUMBER, b[5] AS PROD_DOSER_MALF_MESG_TYP,
       b[6] AS PROD_DOSER_MALF_MESG_TXT, b[7] AS PROD_DOSER_MALF_USR
FROM blocks
WHERE len(list_filter(b, lambda x: x <> '')) > 0
