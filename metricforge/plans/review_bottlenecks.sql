WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pull_request_id ORDER BY _loaded_at DESC) AS rn FROM pull_requests)
  WHERE rn = 1
), h AS (
  SELECT pull_request_id, author_id, state, opened_at,
         CASE WHEN state = 'merged' THEN (epoch_us(merged_at) - epoch_us(opened_at)) / 3600000000.0
              WHEN state = 'open' THEN (epoch_us(TIMESTAMPTZ '2024-07-01 06:00:00+00') - epoch_us(opened_at)) / 3600000000.0
         END AS hours_open
  FROM cur
)
SELECT * FROM h WHERE hours_open > 48
