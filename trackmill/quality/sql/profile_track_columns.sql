SELECT column_name, count(*) AS nb_rows, count(*) - count(value) AS nb_null,
    count(*) FILTER (value = '') AS nb_empty, count(DISTINCT value) AS nb_distinct,
    count(TRY_CAST(regexp_extract(value, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) AS nb_integer,
    count(*) FILTER (isfinite(TRY_CAST(regexp_extract(value,
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE))) AS nb_decimal,
    max(length(value))::INTEGER AS max_length
FROM tracks UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
