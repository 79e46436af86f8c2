-- One row per non-blank 10-cell block of well-formed configuration logs.
WITH m AS (
    SELECT path, string_split(path, '/')[2] AS folder
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND NOT contains(path, 'BALogFile')
      AND contains(path, 'DosKonfigLog') AND size_bytes > 0
), files AS (
    SELECT m.path, substr(m.folder, 5, 4) AS line_number, h.value AS header
    FROM m JOIN log_lines h ON h.path = m.path AND h.line_no = 0
    WHERE length(m.folder) >= 8
      AND len(string_split(regexp_replace(split_part(h.value, ';;', 1), ';+$', ''), ';')) = 10
), cells AS (
    SELECT f.line_number, string_split(l.value, ';')[1:-2] AS c
    FROM log_lines l JOIN files f ON l.path = f.path
    WHERE l.line_no > 0 AND l.value <> f.header
), blocks AS (
    SELECT line_number, c[i * 10 + 1 : i * 10 + 10] AS b
    FROM (SELECT line_number, c, unnest(range(0, len(c) // 10)) AS i FROM cells)
)
SELECT line_number || b[1] AS PROD_DOSER_LINE_NUMBER, b[2] AS PROD_DOSER_MESG_NUM,
       b[3] AS PROD_DOSER_CONFIG_DT, b[4] AS PROD_DOSER_NUMBER, b[5] AS PROD_DOSER_PART,
       b[6] AS PROD_DOSER_PARAMT_TYPE, b[7] AS PROD_DOSER_ORG_VAL, b[8] AS PROD_DOSER_MOD_VAL,
       b[9] AS PROD_DOSER_USER, b[10] AS PROD_DOSER_COMMT
FROM blocks
WHERE len(list_filter(b, lambda x: x <> '')) > 0
