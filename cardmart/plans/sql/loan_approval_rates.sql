-- Approval counts and rates per purpose and score band.
WITH
l AS (
    SELECT * FROM loan_app QUALIFY row_number() OVER (PARTITION BY APPLICATION_ID) = 1
)
SELECT LOAN_PURPOSE,
       CASE WHEN CREDIT_SCORE IS NULL THEN 'unknown' WHEN CREDIT_SCORE < 580 THEN '<580' WHEN CREDIT_SCORE < 670 THEN '580-669'
            WHEN CREDIT_SCORE < 740 THEN '670-739' WHEN CREDIT_SCORE < 800 THEN '740-799' ELSE '800+' END AS SCORE_BAND,
       count(*) AS APPLICATIONS, count(*) FILTER (WHERE APPLICATION_STATUS = 'Approved') AS APPROVED,
       CAST(count(*) FILTER (WHERE APPLICATION_STATUS = 'Approved') AS DOUBLE) / count(*) AS APPROVAL_RATE
FROM l GROUP BY 1, 2
