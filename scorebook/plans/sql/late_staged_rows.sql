-- Staged result rows arriving more than 24 hours after the first row of their batch.
WITH f AS (SELECT batch_id, MIN(received_at) AS first_received FROM staged_results GROUP BY batch_id),
     d AS (SELECT s.batch_id, f.first_received, epoch_us(s.received_at) - epoch_us(f.first_received) AS delay
           FROM staged_results s JOIN f ON s.batch_id = f.batch_id)
SELECT batch_id, first_received, COUNT(*)::BIGINT AS late_rows, MAX(delay) / 3600000000.0 AS max_delay_hours
FROM d WHERE delay > 86400000000 GROUP BY batch_id, first_received
