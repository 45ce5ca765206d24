-- Transactions re-delivered with a change: first and winning amounts.
WITH
g AS (
    SELECT TRANSACTION_ID, count(*) AS DELIVERY_COUNT, count(DISTINCT LOADED_AT) AS LOADS,
           min(LOADED_AT) AS FIRST_LOADED_AT, max(LOADED_AT) AS LATEST_LOADED_AT,
           arg_min_null(TRANSACTION_VALUE, LOADED_AT) AS FV, arg_max_null(TRANSACTION_VALUE, LOADED_AT) AS LV
    FROM card_txn GROUP BY TRANSACTION_ID
)
SELECT TRANSACTION_ID, DELIVERY_COUNT, timezone('UTC', FIRST_LOADED_AT) AS FIRST_LOADED_AT, timezone('UTC', LATEST_LOADED_AT) AS LATEST_LOADED_AT,
       TRY_CAST(CAST(FV AS VARCHAR) AS DECIMAL(18,2)) AS FIRST_VALUE, TRY_CAST(CAST(LV AS VARCHAR) AS DECIMAL(18,2)) AS LATEST_VALUE
FROM g WHERE LOADS >= 2
