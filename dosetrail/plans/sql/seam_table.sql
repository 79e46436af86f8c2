-- One row per full, non-blank seam of a non-blank program in well-formed program logs.
WITH m AS (
    SELECT path, string_split(path, '/')[2] AS folder, substr(string_split(path, '/')[3], 13) AS tail
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3 AND NOT contains(path, 'BALogFile')
      AND NOT contains(path, 'DosKonfigLog') AND contains(path, 'MasterPrgLog') AND size_bytes > 0
), files AS (
    SELECT m.path, substr(m.folder, 5, 4) AS line_number, split_part(m.tail, '.', 1) AS doser,
           h.value AS header, string_split(regexp_replace(h.value, ';+$', ''), ';') AS hc
    FROM m JOIN log_lines h ON h.path = m.path AND h.line_no = 0
    WHERE length(m.folder) >= 8 AND strpos(m.tail, '.') > 0
), marks AS (
    SELECT *,
           list_filter(range(0, len(hc)), lambda i: hc[i + 1] = 'Program number') AS po,
           list_filter(range(0, len(hc)), lambda i: hc[i + 1] = 'Seam number') AS so
    FROM files
), spans AS (
    SELECT path, line_number, doser, header, so, unnest(po) AS lo,
           unnest(list_transform(po, lambda x, k: coalesce(po[k + 1], len(hc) - 1))) AS hi
    FROM marks
), programs AS (
    SELECT path, line_number, doser, header, lo, list_filter(so, lambda s: s > lo AND s < hi) AS seams
    FROM spans
), lines AS (
    SELECT p.*, string_split(l.value, ';')[1:-2] AS c
    FROM log_lines l JOIN programs p ON l.path = p.path
    WHERE l.line_no > 0 AND l.value <> p.header
), blocks AS (
    SELECT line_number, doser, c[lo + 1 : lo + 5] AS pb, c, seams FROM lines
), seams AS (
    SELECT line_number, doser, pb, c[s + 1 : s + 8] AS sb
    FROM (SELECT *, unnest(seams) AS s FROM blocks WHERE len(list_filter(pb, lambda x: x <> '')) > 0)
)
SELECT line_number AS PROD_LINE_NUMBER, doser AS PROD_DOSER_ID,
       pb[1] AS PROD_SEAM_PROGM_NUM, pb[2] AS PROD_SEAM_PROGM_SP_VOL, pb[3] AS PROD_SEAM_PROGM_ACT_VOL,
       pb[4] AS PROD_SEAM_PROGM_STAT, pb[5] AS PROD_SEAM_DT,
       sb[1] AS PROD_SEAM_NUM, sb[2] AS PROD_SEAM_STAT, sb[3] AS PROD_SEAM_SP_VOL, sb[4] AS PROD_SEAM_ACT_VOL,
       sb[5] AS PROD_SEAM_PRESU_MAX_SP, sb[6] AS PROD_SEAM_PRESU_MAX_ACT,
       sb[7] AS PROD_SEAM_PRESU_MIN_SP, sb[8] AS PROD_SEAM_PRESU_MIN_ACT
FROM seams
WHERE len(list_filter(sb, lambda x: x <> '')) > 0 AND len(sb) = 8 AND len(pb) = 5
