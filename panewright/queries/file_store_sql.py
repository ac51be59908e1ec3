"""DuckDB reference SQL for the file listing queries."""

import string

STORE_ENTRIES = """
SELECT file_path AS entry_path, false AS is_dir, octet_length(content) AS file_size, modified_at
FROM stored_files WHERE regexp_full_match(file_path, 'store/[^/]*')
UNION
SELECT regexp_extract(file_path, '^store/[^/]*'), true, 0, NULL
FROM stored_files WHERE regexp_matches(file_path, '^store/[^/]*/')"""

ALL_FILES = rf"""
SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       translate(regexp_extract(file_path, '\.([^./]*)$', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')
           AS extension,
       (len(string_split(file_path, '/')) - 1)::int AS depth, octet_length(content) AS file_size, modified_at
FROM stored_files"""

FOLDER_SIZES = """
WITH split_paths AS (SELECT *, string_split(file_path, '/') AS parts FROM stored_files),
levels AS (SELECT *, unnest(range(1, len(parts))) AS level FROM split_paths)
SELECT array_to_string(parts[:level], '/') AS folder, count(*) FILTER (level = len(parts) - 1) AS direct_files,
       count(*) AS total_files, sum(octet_length(content))::bigint AS total_bytes, max(modified_at) AS last_modified
FROM levels WHERE folder <> '' GROUP BY folder"""

MANIFEST = r"""
WITH judged AS (
    SELECT *, strlen(file_path) <= 1024 AND NOT regexp_matches(file_path, '[\x00-\x1f]|(^|/)\.{0,2}(/|$)')
              AND list_max([strlen(name) FOR name IN string_split(file_path, '/')]) <= 255 AS is_safe
    FROM stored_files),
outcomes AS (
    SELECT *, CASE WHEN NOT is_safe THEN 'unsafe_path'
                   WHEN EXISTS (FROM judged WHERE is_safe AND starts_with(file_path, own.file_path || '/'))
                   THEN 'names_a_folder' ELSE 'written' END AS status
    FROM judged own)
SELECT file_path, status, CASE status WHEN 'written' THEN octet_length(content) END AS file_size,
       CASE status WHEN 'written' THEN sha256(content) END AS sha256
FROM outcomes"""
