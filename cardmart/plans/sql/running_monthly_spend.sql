-- Per card and month: spend, running total and change from the previous month.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
cm AS (
    SELECT CREDIT_CARD_NO, substr(TIMEID, 1, 6) AS YEAR_MONTH, CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS MONTH_AMOUNT
    FROM txns WHERE TIMEID IS NOT NULL GROUP BY 1, 2
),
p AS (
    SELECT cm.*, CAST(coalesce(prev.MONTH_AMOUNT, 0) AS DECIMAL(28,2)) AS PREV_MONTH_AMOUNT
    FROM cm LEFT JOIN cm prev ON prev.CREDIT_CARD_NO = cm.CREDIT_CARD_NO
        AND CAST(substr(prev.YEAR_MONTH, 1, 4) AS INTEGER) * 12 + CAST(substr(prev.YEAR_MONTH, 5, 2) AS INTEGER)
          = CAST(substr(cm.YEAR_MONTH, 1, 4) AS INTEGER) * 12 + CAST(substr(cm.YEAR_MONTH, 5, 2) AS INTEGER) - 1
)
SELECT CREDIT_CARD_NO, YEAR_MONTH, MONTH_AMOUNT,
       CAST(sum(MONTH_AMOUNT) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY YEAR_MONTH ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS RUNNING_AMOUNT,
       PREV_MONTH_AMOUNT, CAST(MONTH_AMOUNT - PREV_MONTH_AMOUNT AS DECIMAL(29,2)) AS MONTH_CHANGE
FROM p
