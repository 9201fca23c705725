SELECT * EXCLUDE (first_published, last_published), first_published IS NOT NULL AS submitted
FROM run_publications
