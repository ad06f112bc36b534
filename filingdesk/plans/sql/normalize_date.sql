SELECT source_file, source_row, 'objections' AS origin, filed_at::DATE AS filed_on
FROM ${parse_timestamp}
UNION ALL
SELECT source_file, source_row, 'objections_numeric', filed_on FROM ${serial_to_date}
