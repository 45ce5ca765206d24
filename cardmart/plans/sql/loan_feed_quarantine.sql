-- Loan-feed fetches that gave no usable page, with the reason.
WITH
p AS (
    SELECT *, coalesce(HTTP_STATUS = 200 AND json_valid(BODY) AND json_type(BODY) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(BODY, '$[*]'), lambda o: json_type(o) = 'OBJECT')), true), false) AS GOOD
    FROM loan_page
)
SELECT URL, timezone('UTC', FETCHED_AT) AS FETCHED_AT, HTTP_STATUS,
       CASE WHEN HTTP_STATUS IS NULL THEN 'transport_error' WHEN HTTP_STATUS <> 200 THEN 'http_status' ELSE 'malformed_body' END AS REASON,
       (SELECT bool_or(q.GOOD) FROM p q WHERE q.URL = p.URL) AS RECOVERED
FROM p WHERE NOT GOOD
