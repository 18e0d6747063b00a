{{feeds}}
SELECT feed, meta_id, count(*)::BIGINT AS deliveries, min(log_offset)::BIGINT AS first_offset,
  max(received_at) AS last_received, epoch(max(received_at)) - epoch(min(received_at)) AS max_delay_seconds
FROM good WHERE meta_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
