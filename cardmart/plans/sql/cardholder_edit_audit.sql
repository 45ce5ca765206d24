-- Outcome of every requested holder edit.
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
e AS (
    SELECT x.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM holders h WHERE h.CREDIT_CARD_NO = x.CREDIT_CARD_NO) THEN 'unknown_card'
                WHEN x.FIELD NOT IN ('SSN', 'FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CREDIT_CARD_NO', 'FULL_STREET_ADDRESS', 'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY', 'CUST_ZIP', 'CUST_PHONE', 'CUST_EMAIL') THEN 'unknown_field'
                WHEN x.FIELD = 'SSN' AND x.NEW_VALUE IS NOT NULL AND NOT (regexp_full_match(x.NEW_VALUE, '[0-9]+') AND TRY_CAST(x.NEW_VALUE AS INTEGER) IS NOT NULL) THEN 'bad_value'
           END AS FAULT
    FROM cardholder_edit x
),
cls AS (
    SELECT e.*, coalesce(FAULT, CASE WHEN max(EDIT_SEQ) FILTER (WHERE FAULT IS NULL) OVER (PARTITION BY CREDIT_CARD_NO, FIELD) > EDIT_SEQ THEN 'superseded' ELSE 'applied' END) AS OUTCOME
    FROM e
)
SELECT EDIT_SEQ, CREDIT_CARD_NO, FIELD, OUTCOME FROM cls
