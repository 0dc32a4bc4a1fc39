WITH a AS (
  SELECT DISTINCT author_id, CAST(date_trunc('week', committed_at) AS DATE) AS w FROM git_commits WHERE author_id IS NOT NULL
), f AS (SELECT author_id, MIN(w) AS cohort_week FROM a GROUP BY author_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((a.w - f.cohort_week) // 7 AS INTEGER) AS weeks_since, COUNT(*) AS active_developers,
       s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM a JOIN f USING (author_id) JOIN s USING (cohort_week)
GROUP BY f.cohort_week, weeks_since, s.cohort_size
