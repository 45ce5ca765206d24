-- Each card's bill for every month in which deliveries landed: what the balance was, what was new and what changed.
WITH
landed AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, LOADED_AT, date_trunc('month', timezone('UTC', LOADED_AT)) AS M,
        COALESCE(TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18, 2)), 0) AS AMOUNT
    FROM card_txn
),
versions AS (
    SELECT *, lead(M) OVER w AS UNTIL, row_number() OVER w = 1 AS IS_FIRST
    FROM (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID, M ORDER BY LOADED_AT DESC) = 1)
    WINDOW w AS (PARTITION BY TRANSACTION_ID ORDER BY M)
),
months AS (
    SELECT CREDIT_CARD_NO, unnest(generate_series(min(M), (SELECT max(M) FROM landed), INTERVAL 1 MONTH)) AS M
    FROM landed GROUP BY CREDIT_CARD_NO
),
closing AS (
    SELECT m.CREDIT_CARD_NO, m.M, COALESCE(sum(v.AMOUNT), 0) AS BALANCE,
        count(*) FILTER (v.IS_FIRST AND v.M = m.M) AS NEW_COUNT, COALESCE(sum(v.AMOUNT) FILTER (v.IS_FIRST AND v.M = m.M), 0) AS NEW_AMOUNT
    FROM months m LEFT JOIN versions v ON v.CREDIT_CARD_NO = m.CREDIT_CARD_NO AND v.M <= m.M AND (v.UNTIL IS NULL OR v.UNTIL > m.M)
    GROUP BY m.CREDIT_CARD_NO, m.M
)
SELECT CREDIT_CARD_NO, strftime(M, '%Y%m') AS BILL_MONTH,
    CAST(COALESCE(lag(BALANCE) OVER w, 0) AS DECIMAL(28, 2)) AS OPENING_BALANCE, NEW_COUNT, CAST(NEW_AMOUNT AS DECIMAL(28, 2)) AS NEW_AMOUNT,
    CAST(BALANCE - COALESCE(lag(BALANCE) OVER w, 0) - NEW_AMOUNT AS DECIMAL(28, 2)) AS ADJUSTMENT_AMOUNT, CAST(BALANCE AS DECIMAL(28, 2)) AS CLOSING_BALANCE
FROM closing
WINDOW w AS (PARTITION BY CREDIT_CARD_NO ORDER BY M)
