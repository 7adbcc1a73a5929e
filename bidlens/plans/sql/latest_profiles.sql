-- Each user's stored profile of the greatest day.
SELECT user_id, max(day) AS day, arg_max(tags, day) AS tags FROM profile_store GROUP BY user_id
