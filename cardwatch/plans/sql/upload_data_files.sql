-- Listed objects that are upload data files: '*.pkl' directly inside raw/transactions/<period>/upload-<n>/,
-- where '*' never crosses '/' and matching is case-sensitive.
SELECT path, modification_time, length
FROM landed_files
WHERE regexp_full_match(path, 'raw/transactions/[^/]*/upload-[^/]*/[^/]*\.pkl')
