-- Validity intervals of each card's holder record versions.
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
)
SELECT CREDIT_CARD_NO, LAST_UPDATED AS VALID_FROM,
       lead(LAST_UPDATED) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) AS VALID_TO,
       lead(LAST_UPDATED) OVER (PARTITION BY CREDIT_CARD_NO ORDER BY LAST_UPDATED) IS NULL AS IS_CURRENT,
       SSN, FIRST_NAME, LAST_NAME, FULL_STREET_ADDRESS, CUST_CITY, CUST_STATE, CUST_ZIP, CUST_PHONE, CUST_EMAIL
FROM versions
