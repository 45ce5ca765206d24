-- Current transactions breaking a rule, with sorted reasons.
WITH
win AS (
    SELECT * FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
),
r AS (
    SELECT w.TRANSACTION_ID, list_sort(list_filter([
        CASE WHEN CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END IS NULL THEN 'missing_date' END,
        CASE WHEN CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END IS NOT NULL AND NOT (regexp_full_match(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '[0-9]{8}') AND try_strptime(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '%Y%m%d') IS NOT NULL) THEN 'impossible_date' END,
        CASE WHEN TRANSACTION_VALUE IS NULL THEN 'missing_amount' END,
        CASE WHEN TRANSACTION_VALUE IS NOT NULL AND CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(38,12)) <> round(CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(38,12)), 2) THEN 'sub_cent_amount' END,
        CASE WHEN TRANSACTION_TYPE IS NULL THEN 'missing_type' END,
        CASE WHEN TRANSACTION_TYPE IS NOT NULL AND TRANSACTION_TYPE NOT IN ('Grocery', 'Fuel', 'Dining', 'Travel', 'Utilities', 'Healthcare', 'Online', 'Cash Advance') THEN 'nonstandard_type' END,
        CASE WHEN CUST_SSN IS NULL THEN 'missing_ssn' END,
        CASE WHEN BRANCH_CODE IS NULL OR NOT EXISTS (SELECT 1 FROM branch_office b WHERE b.BRANCH_CODE = w.BRANCH_CODE) THEN 'unknown_branch' END
    ], lambda x: x IS NOT NULL)) AS REASONS
    FROM win w
)
SELECT TRANSACTION_ID, REASONS FROM r WHERE len(REASONS) > 0
