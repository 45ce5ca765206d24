-- The loan table without repeated applications.
WITH
l AS (
    SELECT * FROM loan_app QUALIFY row_number() OVER (PARTITION BY APPLICATION_ID) = 1
)
SELECT APPLICATION_ID, CUST_SSN, timezone('UTC', APPLIED_AT) AS APPLIED_AT, LOAN_PURPOSE, LOAN_AMOUNT, TERM_MONTHS,
       ANNUAL_INCOME, EMPLOYMENT, DEPENDENTS, HOUSING, APPLICANT_STATE, CREDIT_SCORE, PRIOR_DEFAULT, APPLICATION_STATUS
FROM l
