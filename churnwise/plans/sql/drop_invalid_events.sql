-- drop_invalid_events: expected result of the job of the same name, computed from the raw tables.
SELECT * FROM app_log
WHERE NOT starts_with(vst_dtm, '1970') AND sesn_id IS DISTINCT FROM '#'
