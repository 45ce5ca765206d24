-- Every delivered card's fields after all records and edits, each as its latest change set it.
WITH
records AS (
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
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY CREDIT_CARD_NO
        ORDER BY LAST_UPDATED DESC NULLS LAST, SSN DESC NULLS LAST, FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
            CUST_CITY DESC NULLS LAST, CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST, CUST_ZIP DESC NULLS LAST, CUST_PHONE DESC NULLS LAST,
            CUST_EMAIL DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST) = 1
),
edits AS (
    SELECT CREDIT_CARD_NO AS CARD, FIELD, NEW_VALUE, timezone('UTC', EDITED_AT) AS EDITED_AT
    FROM cardholder_edit
    WHERE FIELD IN ('SSN', 'FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CREDIT_CARD_NO', 'FULL_STREET_ADDRESS', 'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY',
            'CUST_ZIP', 'CUST_PHONE', 'CUST_EMAIL')
        AND (FIELD <> 'SSN' OR NEW_VALUE IS NULL OR (regexp_full_match(NEW_VALUE, '[0-9]+') AND TRY_CAST(NEW_VALUE AS INTEGER) IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY CREDIT_CARD_NO, FIELD ORDER BY EDITED_AT DESC, EDIT_SEQ DESC) = 1
),
changes AS (
    SELECT c.*, CREDIT_CARD_NO AS SOURCE_CARD_NO, e.FIELD AS EDITED, e.NEW_VALUE, e.EDITED_AT,
        e.FIELD IS NOT NULL AND (e.FIELD = 'CREDIT_CARD_NO' OR c.LAST_UPDATED IS NULL OR e.EDITED_AT >= c.LAST_UPDATED) AS LATER
    FROM latest c LEFT JOIN edits e ON c.CREDIT_CARD_NO = e.CARD
)
SELECT SOURCE_CARD_NO,
    CASE WHEN bool_or(LATER AND EDITED = 'SSN') THEN CAST(max(NEW_VALUE) FILTER (EDITED = 'SSN') AS INTEGER) ELSE any_value(SSN) END AS SSN,
    CASE WHEN bool_or(LATER AND EDITED = 'FIRST_NAME') THEN max(NEW_VALUE) FILTER (EDITED = 'FIRST_NAME') ELSE any_value(FIRST_NAME) END AS FIRST_NAME,
    CASE WHEN bool_or(LATER AND EDITED = 'MIDDLE_NAME') THEN max(NEW_VALUE) FILTER (EDITED = 'MIDDLE_NAME') ELSE any_value(MIDDLE_NAME) END AS MIDDLE_NAME,
    CASE WHEN bool_or(LATER AND EDITED = 'LAST_NAME') THEN max(NEW_VALUE) FILTER (EDITED = 'LAST_NAME') ELSE any_value(LAST_NAME) END AS LAST_NAME,
    CASE WHEN bool_or(LATER AND EDITED = 'CREDIT_CARD_NO') THEN max(NEW_VALUE) FILTER (EDITED = 'CREDIT_CARD_NO') ELSE SOURCE_CARD_NO END AS CREDIT_CARD_NO,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_CITY') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_CITY') ELSE any_value(CUST_CITY) END AS CUST_CITY,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_STATE') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_STATE') ELSE any_value(CUST_STATE) END AS CUST_STATE,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_COUNTRY') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_COUNTRY') ELSE any_value(CUST_COUNTRY) END AS CUST_COUNTRY,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_ZIP') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_ZIP') ELSE any_value(CUST_ZIP) END AS CUST_ZIP,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_PHONE') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_PHONE') ELSE any_value(CUST_PHONE) END AS CUST_PHONE,
    CASE WHEN bool_or(LATER AND EDITED = 'CUST_EMAIL') THEN max(NEW_VALUE) FILTER (EDITED = 'CUST_EMAIL') ELSE any_value(CUST_EMAIL) END AS CUST_EMAIL,
    greatest(any_value(LAST_UPDATED), max(EDITED_AT)) AS LAST_UPDATED,
    CASE WHEN bool_or(LATER AND EDITED = 'FULL_STREET_ADDRESS') THEN max(NEW_VALUE) FILTER (EDITED = 'FULL_STREET_ADDRESS') ELSE any_value(FULL_STREET_ADDRESS) END AS FULL_STREET_ADDRESS
FROM changes
GROUP BY SOURCE_CARD_NO
