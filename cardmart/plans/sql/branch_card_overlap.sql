-- Cards used at two or more branches, with each branch's share of the card's spend.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
per AS (
    SELECT CREDIT_CARD_NO, BRANCH_CODE, count(*) AS TRANSACTION_COUNT, CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS TOTAL_AMOUNT
    FROM txns WHERE BRANCH_CODE IS NOT NULL GROUP BY 1, 2
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY CREDIT_CARD_NO) AS BRANCH_COUNT,
           sum(TOTAL_AMOUNT) OVER (PARTITION BY CREDIT_CARD_NO) AS CARD_TOTAL
    FROM per
)
SELECT CREDIT_CARD_NO, BRANCH_CODE, BRANCH_COUNT, TRANSACTION_COUNT, TOTAL_AMOUNT,
       CASE WHEN CARD_TOTAL <> 0 THEN CAST(TOTAL_AMOUNT AS DOUBLE) / CAST(CARD_TOTAL AS DOUBLE) END AS SPEND_SHARE
FROM c WHERE BRANCH_COUNT >= 2
