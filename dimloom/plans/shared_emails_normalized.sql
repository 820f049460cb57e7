-- Normalized emails held by several customers over the whole feed.
WITH pairs AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, customer_id
    FROM customer_load WHERE customer_id IS NOT NULL AND email IS NOT NULL
)
SELECT email_norm, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM pairs WHERE email_norm <> '' GROUP BY email_norm HAVING count(*) > 1
