-- Every delivered transaction row, cleaned.
WITH
t AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
)
SELECT * FROM t
