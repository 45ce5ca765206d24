-- Every branch row, cleaned.
WITH
b AS (
    SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
           coalesce(CAST(BRANCH_ZIP AS VARCHAR), '99999') AS BRANCH_ZIP,
           '(' || substr(CAST(BRANCH_PHONE AS VARCHAR), 1, 3) || ')' || substr(CAST(BRANCH_PHONE AS VARCHAR), 4, 3) || '-' || substr(CAST(BRANCH_PHONE AS VARCHAR), 7) AS BRANCH_PHONE, LAST_UPDATED
    FROM branch_office
)
SELECT * FROM b
