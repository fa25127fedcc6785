-- Mean error of predicted arrivals per five-minute band of the time left to the actual arrival.
WITH last_arrival AS (
  SELECT call_id, arrival_ts AS arrived_at FROM arrival_updates
  WHERE upper(trim(status)) = 'ARRIVED' AND arrival_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY feed_ts DESC, update_id DESC) = 1
), predicted AS (
  SELECT DISTINCT update_id, call_id, arrival_ts, feed_ts FROM arrival_updates
  WHERE upper(trim(status)) = 'PREDICTED' AND arrival_ts IS NOT NULL
), errors AS (
  SELECT epoch_us(arrived_at) - epoch_us(feed_ts) AS lead_us, (epoch_us(arrival_ts) - epoch_us(arrived_at)) / 1e6 AS error_s
  FROM predicted JOIN last_arrival USING (call_id) WHERE feed_ts < arrived_at
)
SELECT (lead_us // 300000000 * 5)::BIGINT AS lead_from_min, count(*) AS predictions,
       avg(error_s) AS mean_error_s, avg(abs(error_s)) AS mean_abs_error_s
FROM errors GROUP BY 1
