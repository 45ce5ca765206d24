-- Each purchase month's spend as known at the end of each month in which deliveries landed.
WITH
deliveries AS (
    SELECT TRANSACTION_ID, LOADED_AT, strftime(timezone('UTC', timezone('UTC', LOADED_AT)), '%Y%m') AS LANDED,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS AMOUNT,
        left(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, 6) AS YEAR_MONTH
    FROM card_txn
),
months AS (SELECT DISTINCT LANDED AS KNOWN_MONTH FROM deliveries),
known AS (
    SELECT KNOWN_MONTH, YEAR_MONTH, AMOUNT
    FROM months JOIN deliveries ON LANDED <= KNOWN_MONTH
    QUALIFY row_number() OVER (PARTITION BY KNOWN_MONTH, TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
totals AS (
    SELECT YEAR_MONTH, KNOWN_MONTH, count(*) AS TRANSACTION_COUNT, CAST(coalesce(sum(AMOUNT), 0) AS DECIMAL(28,2)) AS TOTAL_AMOUNT
    FROM known WHERE YEAR_MONTH IS NOT NULL GROUP BY ALL
),
earlier AS (SELECT KNOWN_MONTH, lag(KNOWN_MONTH) OVER (ORDER BY KNOWN_MONTH) AS BEFORE FROM months)
SELECT t.YEAR_MONTH, t.KNOWN_MONTH, t.TRANSACTION_COUNT, t.TOTAL_AMOUNT,
       CAST(t.TOTAL_AMOUNT - coalesce(b.TOTAL_AMOUNT, 0) AS DECIMAL(28,2)) AS CHANGE_AMOUNT
FROM totals t JOIN earlier e ON e.KNOWN_MONTH = t.KNOWN_MONTH
LEFT JOIN totals b ON b.YEAR_MONTH = t.YEAR_MONTH AND b.KNOWN_MONTH = e.BEFORE
