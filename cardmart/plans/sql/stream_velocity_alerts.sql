-- Cards reaching eight purchases on one day, with the delivery time that crossed.
WITH
f AS (
    SELECT CREDIT_CARD_NO, CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID, TRANSACTION_ID, min(LOADED_AT) AS FIRST_AT
    FROM card_txn WHERE CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY CREDIT_CARD_NO, TIMEID ORDER BY FIRST_AT, TRANSACTION_ID) AS N FROM f
)
SELECT CREDIT_CARD_NO, TIMEID, count(*) AS TXN_COUNT, timezone('UTC', max(FIRST_AT) FILTER (WHERE N = 8)) AS ALERT_AT
FROM r GROUP BY 1, 2 HAVING count(*) >= 8
