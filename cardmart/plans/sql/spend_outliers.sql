-- Transactions over three standard deviations above their card's mean.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
s AS (
    SELECT CREDIT_CARD_NO, avg(CAST(TRANSACTION_VALUE AS DOUBLE)) AS CARD_MEAN, stddev_samp(CAST(TRANSACTION_VALUE AS DOUBLE)) AS CARD_STDDEV
    FROM txns WHERE TRANSACTION_VALUE IS NOT NULL GROUP BY CREDIT_CARD_NO HAVING count(*) >= 10
)
SELECT t.TRANSACTION_ID, t.CREDIT_CARD_NO, t.TRANSACTION_VALUE, s.CARD_MEAN, s.CARD_STDDEV,
       (CAST(t.TRANSACTION_VALUE AS DOUBLE) - s.CARD_MEAN) / s.CARD_STDDEV AS Z_SCORE
FROM txns t JOIN s ON s.CREDIT_CARD_NO = t.CREDIT_CARD_NO
WHERE s.CARD_STDDEV > 0 AND CAST(t.TRANSACTION_VALUE AS DOUBLE) > s.CARD_MEAN + 3 * s.CARD_STDDEV
