SELECT file_path, stem, snapshot, dated_by
FROM business_archives
JOIN dated_files ON path = file_path
WHERE regexp_matches(file_path, '(^|/)denue_[^/]*\.zip$')
