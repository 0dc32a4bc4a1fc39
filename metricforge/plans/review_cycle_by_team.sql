WITH pr AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pull_request_id ORDER BY _loaded_at DESC) AS rn FROM pull_requests)
  WHERE rn = 1 AND state = 'merged' AND merged_at IS NOT NULL
), m AS (
  SELECT pr.pull_request_id, pr.merged_at, pr.review_cycle_time, t.team_id,
         ROW_NUMBER() OVER (PARTITION BY pr.pull_request_id ORDER BY t.start_date DESC, t.team_id DESC) AS k
  FROM pr JOIN team_members t ON t.developer_id = pr.author_id AND t.start_date <= CAST(pr.merged_at AS DATE)
)
SELECT team_id, CAST(date_trunc('week', merged_at) AS DATE) AS week_start, COUNT(*) AS merged_prs,
       AVG(review_cycle_time) FILTER (WHERE review_cycle_time >= 0) AS mean_review_hours,
       MEDIAN(review_cycle_time) FILTER (WHERE review_cycle_time >= 0) AS median_review_hours
FROM m WHERE k = 1
GROUP BY 1, 2
