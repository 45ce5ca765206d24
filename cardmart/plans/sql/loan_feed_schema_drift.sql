-- Loan-feed fields that are missing, unexpected or of the wrong JSON type.
WITH
good AS (
    SELECT URL, BODY FROM loan_page
    WHERE HTTP_STATUS = 200 AND json_valid(BODY) AND json_type(BODY) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(BODY, '$[*]'), lambda o: json_type(o) = 'OBJECT')), true)
),
objs AS (SELECT unnest(json_extract(BODY, '$[*]')) AS O FROM good),
n AS (SELECT count(*) AS N FROM objs),
kv AS (
    SELECT k AS FIELD_NAME,
           CASE json_type(O, '$."' || k || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN NULL WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                ELSE 'other' END AS KIND
    FROM objs, unnest(json_keys(O)) AS u(k)
),
sch(FIELD_NAME, EXPECTED) AS (VALUES ('APPLICATION_ID', 'string'), ('CUST_SSN', 'number'), ('APPLIED_AT', 'string'), ('LOAN_PURPOSE', 'string'), ('LOAN_AMOUNT', 'number'), ('TERM_MONTHS', 'number'), ('ANNUAL_INCOME', 'number'), ('EMPLOYMENT', 'string'), ('DEPENDENTS', 'string'), ('HOUSING', 'string'), ('APPLICANT_STATE', 'string'), ('CREDIT_SCORE', 'number'), ('PRIOR_DEFAULT', 'boolean'), ('APPLICATION_STATUS', 'string')),
seen AS (
    SELECT kv.FIELD_NAME, count(*) AS OBJECT_COUNT,
           count(*) FILTER (WHERE kv.KIND IS NOT NULL AND kv.KIND <> sch.EXPECTED) AS MISTYPED
    FROM kv LEFT JOIN sch USING (FIELD_NAME) GROUP BY kv.FIELD_NAME
)
SELECT coalesce(seen.FIELD_NAME, sch.FIELD_NAME) AS FIELD_NAME, sch.EXPECTED IS NOT NULL AS IN_SCHEMA,
       coalesce(seen.OBJECT_COUNT, 0) AS OBJECT_COUNT,
       CASE WHEN sch.EXPECTED IS NOT NULL THEN (SELECT N FROM n) - coalesce(seen.OBJECT_COUNT, 0) END AS MISSING_COUNT,
       CASE WHEN sch.EXPECTED IS NOT NULL THEN coalesce(seen.MISTYPED, 0) END AS MISTYPED_COUNT
FROM seen FULL JOIN sch USING (FIELD_NAME)
