-- Every card's bill for every month per SSN.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT CREDIT_CARD_NO, CUST_SSN, substr(TIMEID, 1, 6) AS YEAR_MONTH,
       CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS BILL_AMOUNT, count(*) AS TRANSACTION_COUNT
FROM txns WHERE TIMEID IS NOT NULL
GROUP BY CREDIT_CARD_NO, CUST_SSN, substr(TIMEID, 1, 6)
