-- membership_tenure: expected result of the job of the same name, computed from the raw tables.
SELECT party_id, CAST(strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE) AS dt,
       CAST(date_diff('day', CAST(strptime(CAST(mbr_scrb_dt AS VARCHAR), '%Y%m%d') AS DATE),
                      CAST(strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS tenure_days
FROM member_days WHERE mbr_scrb_dt <> 99991231
