-- parse_dates: expected result of the job of the same name, computed from the raw tables.
SELECT party_id,
       CASE WHEN dt IS NULL OR dt = 99991231 THEN NULL ELSE CAST(strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE) END AS dt,
       CASE WHEN vtlt_age_eff_dt IS NULL OR vtlt_age_eff_dt = 99991231 THEN NULL ELSE CAST(strptime(CAST(vtlt_age_eff_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS assessed_on,
       CASE WHEN mbr_scrb_dt IS NULL OR mbr_scrb_dt = 99991231 THEN NULL ELSE CAST(strptime(CAST(mbr_scrb_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS signup,
       CASE WHEN lst_vst_dt IS NULL OR lst_vst_dt = 99991231 THEN NULL ELSE CAST(strptime(CAST(lst_vst_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS last_visit,
       CASE WHEN cancelled_dt IS NULL OR cancelled_dt = 99991231 THEN NULL ELSE CAST(strptime(CAST(cancelled_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS cancelled
FROM member_days
