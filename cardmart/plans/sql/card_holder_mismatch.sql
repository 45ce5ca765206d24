-- Transactions on a holder's card under another SSN.
WITH
holders_clean AS (
    SELECT
        CASE WHEN SSN BETWEEN -2147483648 AND 2147483647 THEN CAST(SSN AS INTEGER) END AS SSN,
        array_to_string(list_transform(string_split(lower(FIRST_NAME), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS FIRST_NAME,
        lower(MIDDLE_NAME) AS MIDDLE_NAME,
        array_to_string(list_transform(string_split(lower(LAST_NAME), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS LAST_NAME,
        CREDIT_CARD_NO, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP,
        '(' || substr(CAST(CUST_PHONE AS VARCHAR), 1, 3) || ')' || substr(CAST(CUST_PHONE AS VARCHAR), 4, 3) || '-' || substr(CAST(CUST_PHONE AS VARCHAR), 7) AS CUST_PHONE,
        CUST_EMAIL,
        timezone('UTC', TRY_CAST(CASE WHEN regexp_full_match(LAST_UPDATED, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN LAST_UPDATED || 'Z' ELSE LAST_UPDATED END AS TIMESTAMPTZ)) AS LAST_UPDATED,
        STREET_NAME || ',' || APT_NO AS FULL_STREET_ADDRESS
    FROM cardholder
),
holders AS (
    SELECT * FROM holders_clean
    QUALIFY row_number() OVER (
        PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED DESC NULLS LAST, SSN DESC NULLS LAST, FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, LAST_NAME DESC NULLS LAST, CUST_CITY DESC NULLS LAST, CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST, CUST_ZIP DESC NULLS LAST, CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST, LAST_UPDATED DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST) = 1
),
txns AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
        TRY_CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
        CAST(YEAR AS VARCHAR) || CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END || CASE WHEN DAY < 10 THEN '0' || CAST(DAY AS VARCHAR) ELSE CAST(DAY AS VARCHAR) END AS TIMEID,
        timezone('UTC', LOADED_AT) AS LOADED_AT
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT t.TRANSACTION_ID, t.CREDIT_CARD_NO, t.CUST_SSN, h.SSN AS HOLDER_SSN
FROM txns t JOIN holders h ON h.CREDIT_CARD_NO = t.CREDIT_CARD_NO
WHERE t.CUST_SSN IS NOT NULL AND h.SSN IS NOT NULL AND t.CUST_SSN <> CAST(h.SSN AS BIGINT)
