-- Deliveries landing 30 or more days after the purchase day.
WITH
d AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID, LOADED_AT,
           CASE WHEN (regexp_full_match(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '[0-9]{8}') AND try_strptime(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '%Y%m%d') IS NOT NULL) THEN strptime(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '%Y%m%d') END AS PD
    FROM card_txn
)
SELECT TRANSACTION_ID, CREDIT_CARD_NO, TIMEID, timezone('UTC', LOADED_AT) AS LOADED_AT,
       CAST(floor((epoch_us(LOADED_AT) - epoch_us(PD)) / 86400000000.0) AS INTEGER) AS LATENESS_DAYS
FROM d WHERE PD IS NOT NULL AND floor((epoch_us(LOADED_AT) - epoch_us(PD)) / 86400000000.0) >= 30
