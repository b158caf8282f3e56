-- For outlets added during the day: lines read before and after their row existed.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (SELECT o.store_id, coalesce(len(o.items), 0) AS n, ru.started_at AS run_started FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at)
SELECT s.store_id, s.added_at,
       CAST(coalesce(sum(r.n) FILTER (WHERE r.run_started < s.added_at), 0) AS BIGINT) AS lines_before,
       CAST(coalesce(sum(r.n) FILTER (WHERE r.run_started >= s.added_at), 0) AS BIGINT) AS lines_after
FROM outlets s LEFT JOIN r ON r.store_id = s.store_id
WHERE s.added_at IS NOT NULL GROUP BY s.store_id, s.added_at
