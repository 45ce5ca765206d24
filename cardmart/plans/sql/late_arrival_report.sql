-- Deliveries, late deliveries and the largest lateness per purchase month.
WITH
d AS (
    SELECT LOADED_AT, try_strptime(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '%Y%m%d') AS PD
    FROM card_txn WHERE regexp_full_match(CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END, '[0-9]{8}')
),
l AS (
    SELECT strftime(PD, '%Y%m') AS YEAR_MONTH,
           CAST(floor((epoch_us(LOADED_AT) - epoch_us(PD)) / 86400000000.0) AS INTEGER) AS LATE
    FROM d WHERE PD IS NOT NULL
)
SELECT YEAR_MONTH, count(*) AS DELIVERIES, count(*) FILTER (WHERE LATE >= 8) AS LATE_DELIVERIES, max(LATE) AS MAX_LATENESS_DAYS
FROM l GROUP BY YEAR_MONTH
