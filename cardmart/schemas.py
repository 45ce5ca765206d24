"""Declared schemas of the raw inputs and column orders of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import types as T

CARDHOLDER_RAW = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.LongType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

BRANCH_RAW = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.LongType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

CARD_TXN_RAW = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("YEAR", T.LongType()),
    T.StructField("MONTH", T.LongType()),
    T.StructField("DAY", T.LongType()),
    T.StructField("LOADED_AT", T.TimestampType()),
])

LOAN_APP = T.StructType([
    T.StructField("APPLICATION_ID", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("APPLIED_AT", T.TimestampType()),
    T.StructField("LOAN_PURPOSE", T.StringType()),
    T.StructField("LOAN_AMOUNT", T.DoubleType()),
    T.StructField("TERM_MONTHS", T.LongType()),
    T.StructField("ANNUAL_INCOME", T.DoubleType()),
    T.StructField("EMPLOYMENT", T.StringType()),
    T.StructField("DEPENDENTS", T.StringType()),
    T.StructField("HOUSING", T.StringType()),
    T.StructField("APPLICANT_STATE", T.StringType()),
    T.StructField("CREDIT_SCORE", T.LongType()),
    T.StructField("PRIOR_DEFAULT", T.BooleanType()),
    T.StructField("APPLICATION_STATUS", T.StringType()),
])

LOAN_PAGE = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("FETCHED_AT", T.TimestampType()),
    T.StructField("HTTP_STATUS", T.LongType()),
    T.StructField("BODY", T.StringType()),
    T.StructField("ERROR", T.StringType()),
])

CARDHOLDER_EDIT = T.StructType([
    T.StructField("EDIT_SEQ", T.LongType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("FIELD", T.StringType()),
    T.StructField("NEW_VALUE", T.StringType()),
    T.StructField("EDITED_AT", T.TimestampType()),
])

LOOKUP_REQUEST = T.StructType([
    T.StructField("REQUEST_ID", T.LongType()),
    T.StructField("ZIP", T.StringType()),
    T.StructField("MONTH", T.StringType()),
    T.StructField("YEAR", T.StringType()),
    T.StructField("CARD_NO", T.StringType()),
    T.StructField("DATE_FROM", T.StringType()),
    T.StructField("DATE_TO", T.StringType()),
    T.StructField("REQUESTED_AT", T.TimestampType()),
])

RAW_SCHEMAS = {
    "cardholder": CARDHOLDER_RAW,
    "branch_office": BRANCH_RAW,
    "card_txn": CARD_TXN_RAW,
    "loan_app": LOAN_APP,
    "loan_page": LOAN_PAGE,
    "cardholder_edit": CARDHOLDER_EDIT,
    "lookup_request": LOOKUP_REQUEST,
}

# Column order of the cleaned holder table (the warehouse customer table).
HOLDER_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "CUST_CITY",
    "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED",
    "FULL_STREET_ADDRESS",
]

BRANCH_COLUMNS = [
    "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
    "BRANCH_ZIP", "BRANCH_PHONE", "LAST_UPDATED",
]

# Column order of the cleaned transaction table.
TXN_COLUMNS = [
    "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
    "TRANSACTION_VALUE", "TIMEID", "LOADED_AT",
]

LOAN_COLUMNS = [f.name for f in LOAN_APP.fields]

# The eight standard transaction types, in their canonical spelling.
TRANSACTION_TYPES = [
    "Grocery", "Fuel", "Dining", "Travel", "Utilities", "Healthcare", "Online", "Cash Advance",
]

# Holder fields that an edit may change, by their upper-case names.
EDITABLE_FIELDS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
]
