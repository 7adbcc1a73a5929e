-- Per stored day: new users, users whose profile changed since their previous stored day, unchanged users.
WITH m AS (
  SELECT day, tags, lag(tags) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM profile_store
)
SELECT day,
  count(*) FILTER (WHERE prev IS NULL) AS new_users,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> tags) AS changed_users,
  count(*) FILTER (WHERE prev = tags) AS unchanged_users
FROM m GROUP BY day
