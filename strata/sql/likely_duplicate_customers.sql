WITH RECURSIVE people AS (
  SELECT DISTINCT customer_id, birth_date, lower(first_name || ' ' || last_name) AS name
  FROM dim_customers WHERE birth_date IS NOT NULL AND first_name != '' AND last_name != ''
), matches AS (
  SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
  FROM people a JOIN people b USING (birth_date)
  WHERE a.customer_id != b.customer_id AND (a.name = b.name
    -- equal before place i, and behind it without one character of either or both
    OR len([i FOR i IN range(1, greatest(length(a.name), length(b.name)) + 1) IF left(a.name, i - 1) = left(b.name, i - 1)
      AND (substr(a.name, i + 1) IN (substr(b.name, i + 1), substr(b.name, i)) OR substr(a.name, i) = substr(b.name, i + 1))]) > 0)
), reached AS (
  SELECT one, other FROM matches UNION SELECT r.one, m.other FROM reached r JOIN matches m ON m.one = r.other
)
SELECT CAST(one AS BIGINT) AS customer_id, CAST(min(other) AS BIGINT) AS group_id, CAST(count(*) AS BIGINT) AS group_size
FROM reached GROUP BY one
