-- Active cards per month since each card's first month, by cohort.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
cm AS (SELECT DISTINCT CREDIT_CARD_NO, substr(TIMEID, 1, 6) AS YM FROM txns WHERE TIMEID IS NOT NULL),
f AS (SELECT CREDIT_CARD_NO, min(YM) AS COHORT_MONTH FROM cm GROUP BY 1),
sz AS (SELECT COHORT_MONTH, count(*) AS COHORT_SIZE FROM f GROUP BY 1)
SELECT f.COHORT_MONTH,
       CAST((CAST(substr(cm.YM, 1, 4) AS INTEGER) * 12 + CAST(substr(cm.YM, 5, 2) AS INTEGER))
          - (CAST(substr(f.COHORT_MONTH, 1, 4) AS INTEGER) * 12 + CAST(substr(f.COHORT_MONTH, 5, 2) AS INTEGER)) AS INTEGER) AS MONTHS_SINCE,
       count(*) AS ACTIVE_CARDS, any_value(sz.COHORT_SIZE) AS COHORT_SIZE
FROM cm JOIN f USING (CREDIT_CARD_NO) JOIN sz USING (COHORT_MONTH)
GROUP BY 1, 2
