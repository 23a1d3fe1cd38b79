-- uses: checked_records
SELECT metric, count(reasons) AS nb_rows
FROM unnest(['rows_read', 'rows_kept', 'rows_dropped', 'null_id', 'null_name', 'bad_popularity',
    'bad_duration', 'bad_release_date']) AS metrics(metric)
LEFT JOIN (SELECT reasons FROM checked_records WHERE delivery_id IS NULL) ON CASE metric
    WHEN 'rows_read' THEN true
    WHEN 'rows_kept' THEN reasons = ''
    WHEN 'rows_dropped' THEN reasons <> ''
    ELSE contains(reasons, metric) END
GROUP BY metric
