-- The well-formed lines of the accepted files.
SELECT file_id, names, fields, low, high
FROM {{csv_fields}} JOIN {{csv_headers}} USING (file_id)
WHERE accepted AND line_no > 1 AND line_text <> '' AND len(fields) = len(names)
