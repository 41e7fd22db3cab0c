-- Listed XML files without a validated registry row of the same name.
SELECT l.file_name, l.size_bytes, l.modified_at FROM feed_listing l
WHERE l.extension = 'xml'
  AND NOT EXISTS (SELECT 1 FROM file_registry r
                  WHERE r.filename = l.file_name AND r.extension = 'xml' AND r.validated)
