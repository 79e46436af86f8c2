-- Files that landed at or after midnight two days after their date folder's day.
WITH m AS (
    SELECT path, string_split(path, '/')[1] AS date_name, modified_at
    FROM landing_files WHERE len(string_split(path, '/')) = 3
), d AS (
    SELECT *, CAST(try_strptime(date_name, '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 2 DAY AS due
    FROM m WHERE regexp_matches(date_name, '^\d{4}-\d{2}-\d{2}$')
)
SELECT path, date_name, modified_at,
       epoch_us(modified_at - due) / 3600e6 AS hours_late
FROM d WHERE due IS NOT NULL AND modified_at >= due
