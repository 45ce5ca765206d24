-- Rows, NULLs and distinct non-NULL values of every column of every raw table.
SELECT 'cardholder' AS TABLE_NAME, 'SSN' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(SSN) AS NULL_COUNT, count(DISTINCT SSN) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'FIRST_NAME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(FIRST_NAME) AS NULL_COUNT, count(DISTINCT FIRST_NAME) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'MIDDLE_NAME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(MIDDLE_NAME) AS NULL_COUNT, count(DISTINCT MIDDLE_NAME) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'LAST_NAME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LAST_NAME) AS NULL_COUNT, count(DISTINCT LAST_NAME) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CREDIT_CARD_NO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CREDIT_CARD_NO) AS NULL_COUNT, count(DISTINCT CREDIT_CARD_NO) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'STREET_NAME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(STREET_NAME) AS NULL_COUNT, count(DISTINCT STREET_NAME) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'APT_NO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(APT_NO) AS NULL_COUNT, count(DISTINCT APT_NO) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_CITY' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_CITY) AS NULL_COUNT, count(DISTINCT CUST_CITY) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_STATE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_STATE) AS NULL_COUNT, count(DISTINCT CUST_STATE) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_COUNTRY' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_COUNTRY) AS NULL_COUNT, count(DISTINCT CUST_COUNTRY) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_ZIP' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_ZIP) AS NULL_COUNT, count(DISTINCT CUST_ZIP) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_PHONE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_PHONE) AS NULL_COUNT, count(DISTINCT CUST_PHONE) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'CUST_EMAIL' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_EMAIL) AS NULL_COUNT, count(DISTINCT CUST_EMAIL) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'cardholder' AS TABLE_NAME, 'LAST_UPDATED' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LAST_UPDATED) AS NULL_COUNT, count(DISTINCT LAST_UPDATED) AS DISTINCT_COUNT FROM cardholder
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_CODE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_CODE) AS NULL_COUNT, count(DISTINCT BRANCH_CODE) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_NAME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_NAME) AS NULL_COUNT, count(DISTINCT BRANCH_NAME) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_STREET' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_STREET) AS NULL_COUNT, count(DISTINCT BRANCH_STREET) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_CITY' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_CITY) AS NULL_COUNT, count(DISTINCT BRANCH_CITY) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_STATE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_STATE) AS NULL_COUNT, count(DISTINCT BRANCH_STATE) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_ZIP' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_ZIP) AS NULL_COUNT, count(DISTINCT BRANCH_ZIP) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'BRANCH_PHONE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_PHONE) AS NULL_COUNT, count(DISTINCT BRANCH_PHONE) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'branch_office' AS TABLE_NAME, 'LAST_UPDATED' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LAST_UPDATED) AS NULL_COUNT, count(DISTINCT LAST_UPDATED) AS DISTINCT_COUNT FROM branch_office
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'TRANSACTION_ID' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(TRANSACTION_ID) AS NULL_COUNT, count(DISTINCT TRANSACTION_ID) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'CUST_SSN' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_SSN) AS NULL_COUNT, count(DISTINCT CUST_SSN) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'CREDIT_CARD_NO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CREDIT_CARD_NO) AS NULL_COUNT, count(DISTINCT CREDIT_CARD_NO) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'BRANCH_CODE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BRANCH_CODE) AS NULL_COUNT, count(DISTINCT BRANCH_CODE) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'TRANSACTION_TYPE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(TRANSACTION_TYPE) AS NULL_COUNT, count(DISTINCT TRANSACTION_TYPE) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'TRANSACTION_VALUE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(TRANSACTION_VALUE) AS NULL_COUNT, count(DISTINCT TRANSACTION_VALUE) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'YEAR' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(YEAR) AS NULL_COUNT, count(DISTINCT YEAR) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'MONTH' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(MONTH) AS NULL_COUNT, count(DISTINCT MONTH) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'DAY' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(DAY) AS NULL_COUNT, count(DISTINCT DAY) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'card_txn' AS TABLE_NAME, 'LOADED_AT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LOADED_AT) AS NULL_COUNT, count(DISTINCT LOADED_AT) AS DISTINCT_COUNT FROM card_txn
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'APPLICATION_ID' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(APPLICATION_ID) AS NULL_COUNT, count(DISTINCT APPLICATION_ID) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'CUST_SSN' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CUST_SSN) AS NULL_COUNT, count(DISTINCT CUST_SSN) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'APPLIED_AT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(APPLIED_AT) AS NULL_COUNT, count(DISTINCT APPLIED_AT) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'LOAN_PURPOSE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LOAN_PURPOSE) AS NULL_COUNT, count(DISTINCT LOAN_PURPOSE) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'LOAN_AMOUNT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(LOAN_AMOUNT) AS NULL_COUNT, count(DISTINCT LOAN_AMOUNT) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'TERM_MONTHS' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(TERM_MONTHS) AS NULL_COUNT, count(DISTINCT TERM_MONTHS) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'ANNUAL_INCOME' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(ANNUAL_INCOME) AS NULL_COUNT, count(DISTINCT ANNUAL_INCOME) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'EMPLOYMENT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(EMPLOYMENT) AS NULL_COUNT, count(DISTINCT EMPLOYMENT) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'DEPENDENTS' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(DEPENDENTS) AS NULL_COUNT, count(DISTINCT DEPENDENTS) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'HOUSING' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(HOUSING) AS NULL_COUNT, count(DISTINCT HOUSING) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'APPLICANT_STATE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(APPLICANT_STATE) AS NULL_COUNT, count(DISTINCT APPLICANT_STATE) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'CREDIT_SCORE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CREDIT_SCORE) AS NULL_COUNT, count(DISTINCT CREDIT_SCORE) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'PRIOR_DEFAULT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(PRIOR_DEFAULT) AS NULL_COUNT, count(DISTINCT PRIOR_DEFAULT) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_app' AS TABLE_NAME, 'APPLICATION_STATUS' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(APPLICATION_STATUS) AS NULL_COUNT, count(DISTINCT APPLICATION_STATUS) AS DISTINCT_COUNT FROM loan_app
UNION ALL
SELECT 'loan_page' AS TABLE_NAME, 'URL' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(URL) AS NULL_COUNT, count(DISTINCT URL) AS DISTINCT_COUNT FROM loan_page
UNION ALL
SELECT 'loan_page' AS TABLE_NAME, 'FETCHED_AT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(FETCHED_AT) AS NULL_COUNT, count(DISTINCT FETCHED_AT) AS DISTINCT_COUNT FROM loan_page
UNION ALL
SELECT 'loan_page' AS TABLE_NAME, 'HTTP_STATUS' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(HTTP_STATUS) AS NULL_COUNT, count(DISTINCT HTTP_STATUS) AS DISTINCT_COUNT FROM loan_page
UNION ALL
SELECT 'loan_page' AS TABLE_NAME, 'BODY' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(BODY) AS NULL_COUNT, count(DISTINCT BODY) AS DISTINCT_COUNT FROM loan_page
UNION ALL
SELECT 'loan_page' AS TABLE_NAME, 'ERROR' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(ERROR) AS NULL_COUNT, count(DISTINCT ERROR) AS DISTINCT_COUNT FROM loan_page
UNION ALL
SELECT 'cardholder_edit' AS TABLE_NAME, 'EDIT_SEQ' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(EDIT_SEQ) AS NULL_COUNT, count(DISTINCT EDIT_SEQ) AS DISTINCT_COUNT FROM cardholder_edit
UNION ALL
SELECT 'cardholder_edit' AS TABLE_NAME, 'CREDIT_CARD_NO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CREDIT_CARD_NO) AS NULL_COUNT, count(DISTINCT CREDIT_CARD_NO) AS DISTINCT_COUNT FROM cardholder_edit
UNION ALL
SELECT 'cardholder_edit' AS TABLE_NAME, 'FIELD' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(FIELD) AS NULL_COUNT, count(DISTINCT FIELD) AS DISTINCT_COUNT FROM cardholder_edit
UNION ALL
SELECT 'cardholder_edit' AS TABLE_NAME, 'NEW_VALUE' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(NEW_VALUE) AS NULL_COUNT, count(DISTINCT NEW_VALUE) AS DISTINCT_COUNT FROM cardholder_edit
UNION ALL
SELECT 'cardholder_edit' AS TABLE_NAME, 'EDITED_AT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(EDITED_AT) AS NULL_COUNT, count(DISTINCT EDITED_AT) AS DISTINCT_COUNT FROM cardholder_edit
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'REQUEST_ID' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(REQUEST_ID) AS NULL_COUNT, count(DISTINCT REQUEST_ID) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'ZIP' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(ZIP) AS NULL_COUNT, count(DISTINCT ZIP) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'MONTH' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(MONTH) AS NULL_COUNT, count(DISTINCT MONTH) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'YEAR' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(YEAR) AS NULL_COUNT, count(DISTINCT YEAR) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'CARD_NO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(CARD_NO) AS NULL_COUNT, count(DISTINCT CARD_NO) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'DATE_FROM' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(DATE_FROM) AS NULL_COUNT, count(DISTINCT DATE_FROM) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'DATE_TO' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(DATE_TO) AS NULL_COUNT, count(DISTINCT DATE_TO) AS DISTINCT_COUNT FROM lookup_request
UNION ALL
SELECT 'lookup_request' AS TABLE_NAME, 'REQUESTED_AT' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(REQUESTED_AT) AS NULL_COUNT, count(DISTINCT REQUESTED_AT) AS DISTINCT_COUNT FROM lookup_request
