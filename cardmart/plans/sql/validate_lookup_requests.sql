-- Well-formedness flags of every lookup request.
WITH
r AS (SELECT * FROM lookup_request)
SELECT REQUEST_ID,
       coalesce(regexp_full_match(ZIP, '[0-9]{5}'), false) AS ZIP_VALID,
       coalesce((CASE WHEN regexp_full_match(MONTH, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MONTH, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END) BETWEEN 1 AND 12, false) AND coalesce(regexp_full_match(YEAR, '[0-9]{4}'), false) AS PERIOD_VALID,
       coalesce(regexp_full_match(DATE_FROM, '[0-9]{8}') OR regexp_full_match(DATE_FROM, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AND coalesce(regexp_full_match(DATE_TO, '[0-9]{8}') OR regexp_full_match(DATE_TO, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS DATES_VALID
FROM r
