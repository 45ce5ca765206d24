-- Every well-formed monthly-bill request answered.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
req AS (
    SELECT REQUEST_ID, ZIP, CARD_NO,
           YEAR || lpad(CAST(CASE WHEN regexp_full_match(MONTH, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MONTH, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS VARCHAR), 2, '0') AS YM
    FROM lookup_request WHERE coalesce((CASE WHEN regexp_full_match(MONTH, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MONTH, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END) BETWEEN 1 AND 12, false) AND coalesce(regexp_full_match(YEAR, '[0-9]{4}'), false)
)
SELECT r.REQUEST_ID, t.CUST_SSN, CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(28,2)) AS BILL_AMOUNT, count(*) AS TRANSACTION_COUNT
FROM req r JOIN txns t ON t.CREDIT_CARD_NO = r.CARD_NO AND t.TIMEID BETWEEN r.YM || '01' AND r.YM || '31'
GROUP BY r.REQUEST_ID, t.CUST_SSN
