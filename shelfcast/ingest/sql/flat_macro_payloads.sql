-- What each accepted indicator payload states. No payload can have a month twice.
SELECT * FROM ${macro_records}
