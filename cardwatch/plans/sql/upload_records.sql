-- Every record of every upload data file, tagged with its file; repeats kept.
SELECT *
FROM card_tx
WHERE source_file IN (
  SELECT path FROM landed_files
  WHERE regexp_full_match(path, 'raw/transactions/[^/]*/upload-[^/]*/[^/]*\.pkl')
)
