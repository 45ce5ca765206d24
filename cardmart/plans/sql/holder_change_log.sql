-- Field changes between consecutive versions of each card's holder record.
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
versions AS (
    SELECT * FROM holders_clean WHERE LAST_UPDATED IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CREDIT_CARD_NO, LAST_UPDATED ORDER BY SSN DESC NULLS LAST, FIRST_NAME DESC NULLS LAST, LAST_NAME DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST, CUST_CITY DESC NULLS LAST, CUST_STATE DESC NULLS LAST, CUST_ZIP DESC NULLS LAST, CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST) = 1
),
p AS (
    SELECT *, lag(LAST_UPDATED) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_FROM,
           lag(SSN) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_SSN,
           lag(FIRST_NAME) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_FIRST_NAME,
           lag(LAST_NAME) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_LAST_NAME,
           lag(FULL_STREET_ADDRESS) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_FULL_STREET_ADDRESS,
           lag(CUST_CITY) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_CUST_CITY,
           lag(CUST_STATE) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_CUST_STATE,
           lag(CUST_ZIP) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_CUST_ZIP,
           lag(CUST_PHONE) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_CUST_PHONE,
           lag(CUST_EMAIL) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS P_CUST_EMAIL
    FROM versions
)
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'SSN' AS FIELD, CAST(P_SSN AS VARCHAR) AS OLD_VALUE, CAST(SSN AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND SSN IS DISTINCT FROM P_SSN
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'FIRST_NAME' AS FIELD, CAST(P_FIRST_NAME AS VARCHAR) AS OLD_VALUE, CAST(FIRST_NAME AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND FIRST_NAME IS DISTINCT FROM P_FIRST_NAME
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'LAST_NAME' AS FIELD, CAST(P_LAST_NAME AS VARCHAR) AS OLD_VALUE, CAST(LAST_NAME AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND LAST_NAME IS DISTINCT FROM P_LAST_NAME
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'FULL_STREET_ADDRESS' AS FIELD, CAST(P_FULL_STREET_ADDRESS AS VARCHAR) AS OLD_VALUE, CAST(FULL_STREET_ADDRESS AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND FULL_STREET_ADDRESS IS DISTINCT FROM P_FULL_STREET_ADDRESS
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'CUST_CITY' AS FIELD, CAST(P_CUST_CITY AS VARCHAR) AS OLD_VALUE, CAST(CUST_CITY AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND CUST_CITY IS DISTINCT FROM P_CUST_CITY
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'CUST_STATE' AS FIELD, CAST(P_CUST_STATE AS VARCHAR) AS OLD_VALUE, CAST(CUST_STATE AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND CUST_STATE IS DISTINCT FROM P_CUST_STATE
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'CUST_ZIP' AS FIELD, CAST(P_CUST_ZIP AS VARCHAR) AS OLD_VALUE, CAST(CUST_ZIP AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND CUST_ZIP IS DISTINCT FROM P_CUST_ZIP
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'CUST_PHONE' AS FIELD, CAST(P_CUST_PHONE AS VARCHAR) AS OLD_VALUE, CAST(CUST_PHONE AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND CUST_PHONE IS DISTINCT FROM P_CUST_PHONE
UNION ALL
SELECT CREDIT_CARD_NO, LAST_UPDATED AS CHANGED_AT, 'CUST_EMAIL' AS FIELD, CAST(P_CUST_EMAIL AS VARCHAR) AS OLD_VALUE, CAST(CUST_EMAIL AS VARCHAR) AS NEW_VALUE FROM p WHERE P_FROM IS NOT NULL AND CUST_EMAIL IS DISTINCT FROM P_CUST_EMAIL
