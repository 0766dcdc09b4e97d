-- What each accepted sales payload states. No payload can have a row twice.
SELECT * FROM ${sales_records}
