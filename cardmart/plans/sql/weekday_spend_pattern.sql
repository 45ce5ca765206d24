-- Spend and transactions per ISO day of week.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT CAST(isodow(strptime(TIMEID, '%Y%m%d')) AS INTEGER) AS DAY_OF_WEEK, count(*) AS TRANSACTION_COUNT,
       CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS TOTAL_AMOUNT,
       CASE WHEN count(TRANSACTION_VALUE) > 0 THEN CAST(CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS DOUBLE) / count(TRANSACTION_VALUE) END AS AVG_AMOUNT
FROM txns WHERE (regexp_full_match(TIMEID, '[0-9]{8}') AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL)
GROUP BY 1
