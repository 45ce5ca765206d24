-- One row per application id among the objects of good loan-feed fetches.
WITH
good AS (
    SELECT URL, BODY FROM loan_page
    WHERE HTTP_STATUS = 200 AND json_valid(BODY) AND json_type(BODY) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(BODY, '$[*]'), lambda o: json_type(o) = 'OBJECT')), true)
),
objs AS (
    SELECT URL AS SOURCE_URL, unnest(json_extract(BODY, '$[*]')) AS O FROM good
),
apps AS (
    SELECT json_extract_string(O, '$.APPLICATION_ID') AS APPLICATION_ID,
           TRY_CAST(json_extract_string(O, '$.CUST_SSN') AS BIGINT) AS CUST_SSN,
           timezone('UTC', TRY_CAST(CASE WHEN regexp_full_match(json_extract_string(O, '$.APPLIED_AT'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN json_extract_string(O, '$.APPLIED_AT') || 'Z' ELSE json_extract_string(O, '$.APPLIED_AT') END AS TIMESTAMPTZ)) AS APPLIED_AT,
           json_extract_string(O, '$.LOAN_PURPOSE') AS LOAN_PURPOSE,
           TRY_CAST(json_extract_string(O, '$.LOAN_AMOUNT') AS DOUBLE) AS LOAN_AMOUNT,
           TRY_CAST(json_extract_string(O, '$.TERM_MONTHS') AS BIGINT) AS TERM_MONTHS,
           TRY_CAST(json_extract_string(O, '$.ANNUAL_INCOME') AS DOUBLE) AS ANNUAL_INCOME,
           json_extract_string(O, '$.EMPLOYMENT') AS EMPLOYMENT,
           json_extract_string(O, '$.DEPENDENTS') AS DEPENDENTS,
           json_extract_string(O, '$.HOUSING') AS HOUSING,
           json_extract_string(O, '$.APPLICANT_STATE') AS APPLICANT_STATE,
           TRY_CAST(json_extract_string(O, '$.CREDIT_SCORE') AS BIGINT) AS CREDIT_SCORE,
           TRY_CAST(json_extract_string(O, '$.PRIOR_DEFAULT') AS BOOLEAN) AS PRIOR_DEFAULT,
           json_extract_string(O, '$.APPLICATION_STATUS') AS APPLICATION_STATUS,
           SOURCE_URL
    FROM objs
)
SELECT * FROM apps QUALIFY row_number() OVER (PARTITION BY APPLICATION_ID ORDER BY SOURCE_URL DESC) = 1
