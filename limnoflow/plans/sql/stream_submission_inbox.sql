SELECT * FROM publish_submissions WHERE file_id IS NOT NULL
