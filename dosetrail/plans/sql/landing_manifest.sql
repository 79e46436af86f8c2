-- Files exactly three levels deep with their path parts.
SELECT path,
       string_split(path, '/')[1] AS date_name,
       string_split(path, '/')[2] AS folder_name,
       string_split(path, '/')[3] AS file_name,
       size_bytes,
       modified_at
FROM landing_files
WHERE len(string_split(path, '/')) = 3
