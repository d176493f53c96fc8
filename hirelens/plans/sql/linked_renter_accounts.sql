-- Accounts reached from each account over any number of shared values.
WITH RECURSIVE a AS (
    SELECT * FROM renters WHERE user_id <> '' AND first_name <> '' AND last_name <> '' AND email <> '' AND creation_date <> ''
), v AS (
    SELECT user_id, 'licence' AS kind, lower(trim(driver_license_number)) AS value FROM a
    UNION SELECT user_id, 'email', lower(trim(email)) FROM a
    UNION SELECT user_id, 'phone', lower(trim(phone_number)) FROM a
), e AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM v x JOIN v y USING (kind, value)
    WHERE value <> '' AND x.user_id <> y.user_id
), reached AS (
    SELECT user_id AS a, user_id AS b FROM a UNION SELECT r.a, e.b FROM reached r JOIN e ON r.b = e.a
), g AS (SELECT a AS user_id, min(b) AS group_id FROM reached GROUP BY a),
s AS (SELECT user_id, sum(cents) AS cents FROM @@_known_renter_rentals@@ GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER w AS accounts_in_group, CAST(coalesce(cents, 0) AS DOUBLE) / 100 AS account_spending,
       CAST(sum(coalesce(cents, 0)) OVER w AS DOUBLE) / 100 AS group_spending
FROM g LEFT JOIN s USING (user_id) WINDOW w AS (PARTITION BY group_id)
