-- Spend per month, one column per standard type.
WITH
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
typed AS (
    SELECT substr(TIMEID, 1, 6) AS YEAR_MONTH, CASE lower(trim(TRANSACTION_TYPE)) WHEN 'grocery' THEN 'Grocery' WHEN 'fuel' THEN 'Fuel' WHEN 'dining' THEN 'Dining' WHEN 'travel' THEN 'Travel' WHEN 'utilities' THEN 'Utilities' WHEN 'healthcare' THEN 'Healthcare' WHEN 'online' THEN 'Online' WHEN 'cash advance' THEN 'Cash Advance' END AS TYPE, TRANSACTION_VALUE
    FROM txns WHERE TIMEID IS NOT NULL
)
SELECT YEAR_MONTH,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Grocery' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS GROCERY,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Fuel' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS FUEL,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Dining' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS DINING,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Travel' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS TRAVEL,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Utilities' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS UTILITIES,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Healthcare' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS HEALTHCARE,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Online' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS ONLINE,
       CAST(coalesce(sum(CASE WHEN TYPE = 'Cash Advance' THEN TRANSACTION_VALUE END), 0) AS DECIMAL(28,2)) AS CASH_ADVANCE
FROM typed WHERE TYPE IS NOT NULL GROUP BY YEAR_MONTH
