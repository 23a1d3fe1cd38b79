SELECT *, year(received_at)::INTEGER AS year, month(received_at)::INTEGER AS month,
    day(received_at)::INTEGER AS day
FROM track_deliveries
