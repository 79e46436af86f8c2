-- Kind, line number, doser number and malformed reason of every routed file.
WITH m AS (
    SELECT path, string_split(path, '/')[2] AS folder, string_split(path, '/')[3] AS file_name, size_bytes
    FROM landing_files
    WHERE len(string_split(path, '/')) = 3
), k AS (
    SELECT *,
           CASE WHEN contains(path, 'BALogFile') THEN 'malfunction'
                WHEN contains(path, 'DosKonfigLog') THEN 'configuration'
                WHEN contains(path, 'MasterPrgLog') THEN 'production' END AS kind,
           substr(file_name, 13) AS tail
    FROM m
)
SELECT path, kind,
       CASE WHEN length(folder) >= 8 THEN substr(folder, 5, 4) END AS line_number,
       CASE WHEN kind = 'production' AND strpos(tail, '.') > 0 THEN split_part(tail, '.', 1) END AS doser_number,
       CASE WHEN length(folder) < 8 THEN 'line_folder'
            WHEN kind = 'production' AND strpos(tail, '.') = 0 THEN 'file_name' END AS malformed_reason,
       size_bytes = 0 AS is_empty
FROM k
WHERE kind IS NOT NULL
